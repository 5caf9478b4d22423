"""Repair of damaged conversations at the lowest cost.

A conversation is sound when it is empty or an optional system message
followed by pairs of a user's and an assistant's message.  Four edits make it
so: keep a message (free), give it the role of user or assistant (1), delete
it (2) or insert an empty one (5).  Blank messages and repeated ones must go;
keeping one that breaks off costs 5 more.

Which edits are cheapest is a lightest derivation in Knuth's sense.  An item
says "the first k messages can be edited into a text that ends in state q"; it
follows from an item for k - 1 messages together with an edit of the next one.
An agenda pops the items in the order of (cost, messages, edits), which no
deduction lowers, so a popped item is final, and the search ends with the
first item for a sound whole.

Spark orders the messages, finds their faults and applies the edits.  The
agenda sees one letter a message and works through long conversations block by
block.

Defined results: a null role or text counts as one space.  Messages are taken
by turn, nulls first, then by role and text where turns are equal.  Rows without
a conv_id form one conversation.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Messages that one agenda covers.
BLOCK = 256

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: The state after a message with the role's initial; the empty state is the start.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
SOUND = ("", "a")
#: The code of a message that must go; others are the initial of their role,
#: in upper case where the message breaks off.
GONE = "-"


def _edits(code: str) -> list[tuple[int, str, str]]:
    """The edits of a message as (cost, initial of the edit, role it leaves)."""
    if code == GONE:
        return [(DELETE, "D", "")]
    extra = TRUNCATED if code.isupper() else 0
    kept = [(KEEP + extra, "K", code.lower())] if code.lower() in "sua" else []
    return [(DELETE, "D", ""), *kept, (REROLE + extra, "R", "u"), (REROLE + extra, "R", "a")]


EDITS = {code: _edits(code) for code in "suaoSUAO" + GONE}
INSERTS = [(INSERT, "I", "u"), (INSERT, "I", "a")]


def _agenda(begun: dict[str, tuple[int, int]], codes: str, last: bool) -> dict[str, tuple]:
    """The lightest edits of the codes for each state after them, as (cost,
    rank of the beginning, edits, state of the beginning).

    begun gives cost and rank of the states before the codes.  Only the last
    block may end with insertions, and it ends with its first sound state.
    Edits of equal cost before a block are never the beginning of one another,
    so their rank stands for them."""
    agenda = [(cost, 0, rank, "", state, state) for state, (cost, rank) in begun.items()]
    heapq.heapify(agenda)
    final: set[tuple[int, str]] = set()
    found: dict[str, tuple] = {}
    while agenda and len(found) < 4:
        cost, k, rank, edits, state, origin = heapq.heappop(agenda)
        if (k, state) in final:
            continue
        final.add((k, state))
        if k == len(codes):
            if not last:
                found[state] = (cost, rank, edits, origin)
                continue
            if state in SOUND:
                return {state: (cost, rank, edits, origin)}
        steps = [(1, e) for e in EDITS[codes[k]]] if k < len(codes) else []
        for taken, (weight, letter, role) in steps + [(0, e) for e in INSERTS]:
            after = NEXT.get((state, role)) if role else state
            if after is not None and (k + taken, after) not in final:
                heapq.heappush(agenda, (cost + weight, k + taken, rank, edits + letter, after, origin))
    return found


def lightest_edits(codes: str, block: int = BLOCK) -> str:
    """The cheapest edits of a conversation as their initials, in order; of
    equally cheap ones the least in ASCII."""
    begun, trail = {"": (0, 0)}, []
    for at in range(0, max(len(codes), 1), block):
        found = _agenda(begun, codes[at:at + block], at + block >= len(codes))
        order = sorted(found, key=lambda state: found[state][1:3])
        begun = {state: (found[state][0], rank) for rank, state in enumerate(order)}
        trail.append(found)
    state, parts = next(iter(begun)), []
    for found in reversed(trail):
        parts.append(found[state][2])
        state = found[state][3]
    return "".join(reversed(parts))


def steps_of(codes: str, edits: str) -> list[str]:
    """For each message what the edits do with it, as pairs of an edit and the
    initial of the role it leaves; an insertion goes with the message after it,
    one at the end with the last message."""
    steps, waiting, state = [], "", ""
    for letter in edits:
        role = "-"
        if letter != "D":
            role = "s" if letter == "K" and codes[len(steps)].lower() == "s" else "a" if state == "u" else "u"
            state = role
        waiting += letter + role
        if letter != "I":
            steps.append(waiting)
            waiting = ""
    if waiting:
        steps[-1] += waiting
    return steps


def with_faults(conversations: DataFrame) -> DataFrame:
    """Every message with its place in the conversation (from 1), its fault
    (blank, duplicate, truncated or null), the turns missing before it (gap),
    whether its role can't follow the one before (illegal, 0 or 1) and its code
    for the agenda.  key names the conversation and is never null."""
    rows = conversations.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key"), "conv_id", "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("key").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    # One shuffle serves both windows.
    rows = (rows.repartition("key").withColumn("copy", F.row_number().over(seen))
            .withColumn("place", F.row_number().over(order))
            .withColumn("gap", F.greatest(F.lit(0), F.col("turn") - F.lag("turn").over(order) - 1).cast("long"))
            .withColumn("pair", F.concat(F.lag(initial).over(order), initial)))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (rows.withColumn("fault", fault)
            .withColumn("illegal", F.coalesce((~F.col("pair").isin("su", "ua", "au")).cast("int"), F.lit(0)))
            .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), GONE)
                        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
            .drop("copy", "pair"))


def _slices(batches: Iterator[pa.RecordBatch], first: str) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Slices of rows of one conversation each, and whether it begins there,
    as the column first tells."""
    for batch in batches:
        begins = batch.column(first).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(begins[1:]) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a), bool(begins[a])


def repair_steps(messages: DataFrame) -> DataFrame:
    """Per conversation of with_faults what happens to each message: (key,
    steps) with one entry of steps_of a message."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts = None, []

        def row() -> pa.RecordBatch:
            codes = "".join(parts)
            return pa.RecordBatch.from_arrays(
                [key, pa.array([steps_of(codes, lightest_edits(codes))], pa.list_(pa.string()))], ["key", "steps"])

        for part, begins in _slices(batches, "first"):
            if begins and parts:
                yield row()
                parts = []
            key = part.column("key").slice(0, 1)
            parts.append("".join(part.column("code").to_pylist()))
        if parts:
            yield row()

    # conv_id comes along so that Spark can shuffle the messages once for this and for the join with its result.
    return (messages.sortWithinPartitions("key", "place")
            .select("key", "conv_id", (F.col("place") == 1).alias("first"), "code")
            .mapInArrow(run, "key string, steps array<string>"))


def edited_messages(conversations: DataFrame) -> DataFrame:
    """Every message with the edit that the cheapest repair makes, and the
    inserted ones: the columns of with_faults, part (which orders the rows of
    one place), edit (D, I, K or R), cost, and role and text as repaired, null
    where deleted."""
    messages = with_faults(conversations)
    both = messages.join(repair_steps(messages), "key")
    rows = both.select(
        "key", "conv_id", "place", "turn", "fault", "gap", "illegal", F.col("role").alias("old"), "text",
        F.posexplode(F.regexp_extract_all(F.element_at("steps", F.col("place")), F.lit("(..)"), F.lit(1))).alias("part", "step"))
    edit, left = F.substring("step", 1, 1), F.substring("step", 2, 1)
    own = edit != "I"
    cost = (F.when(edit == "R", REROLE).when(edit == "D", DELETE).when(edit == "I", INSERT).otherwise(KEEP)
            + F.when(edit.isin("K", "R") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0))
    return rows.select(
        "key", "conv_id", "place", "part", F.when(own, F.col("turn")).alias("turn"),
        F.when(own, F.col("fault")).alias("fault"), F.when(own, F.col("gap")).alias("gap"),
        F.when(own, F.col("illegal")).alias("illegal"), edit.alias("edit"), cost.cast("long").alias("cost"),
        F.when(edit == "K", F.col("old")).when(left == "u", "user").when(left == "a", "assistant").alias("role"),
        F.when(edit == "I", "").when(edit != "D", F.col("text")).alias("text"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 1), role, text, and
    the turn that a message had (null if inserted)."""
    order = Window.partitionBy("key").orderBy("place", "part")
    return (edited_messages(conversations).where("edit != 'D'")
            .select("conv_id", F.row_number().over(order).alias("position"), "role", "text", "turn"))


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation its missing turns, faults by kind, neighbours whose
    roles can't follow each other, the cost and edits of its repair, and a
    sha256 of the repaired messages as role:text, joined by newlines.

    A task hashes its conversations message by message, so that the longest one
    needn't fit into memory; only its edits do, which are part of the result."""
    rows = edited_messages(conversations)
    kind = lambda name: F.coalesce((F.col("fault") == name).cast("long"), F.lit(0)).alias(name)
    rows = (rows.repartition("key").sortWithinPartitions("key", "place", "part").select(
        ((F.col("place") == 1) & (F.col("part") == 0)).alias("first"), "conv_id",
        F.coalesce("gap", F.lit(0)).alias("gaps"), kind("blank"), kind("duplicate"), kind("truncated"),
        F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"), "cost", "edit",
        F.concat("role", F.lit(":"), "text").alias("line")))
    schema = T.StructType([T.StructField("conv_id", conversations.schema["conv_id"].dataType),
                           *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, sums, edits, digest, between = None, None, [], None, b""

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [name, *[pa.array([n], pa.int64()) for n in sums.tolist()],
                 pa.array(["".join(edits)]), pa.array([digest.hexdigest()])], schema.names)

        for part, begins in _slices(batches, "first"):
            if begins:
                if name is not None:
                    yield row()
                name, sums, edits, digest, between = part.column("conv_id").slice(0, 1), 0, [], hashlib.sha256(), b""
            sums = sums + np.array([part.column(c).to_numpy().sum() for c in COUNTS])
            edits.append("".join(part.column("edit").to_pylist()))
            for line in part.column("line").to_pylist():
                if line is not None:
                    digest.update(between + line.encode())
                    between = b"\n"
        if name is not None:
            yield row()

    return rows.mapInArrow(run, schema)
