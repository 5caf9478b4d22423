"""Personal data: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers are found by format.
Identifiers without one, such as access tokens, are learned.  Seeds are values
that look random beyond doubt; the words and signs in front of them become
patterns; patterns and values form a graph in which confidence flows back and
forth; and patterns that end up trusted mark whatever value they stand before,
also those that no seed resembles.  These values lead to further patterns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart.llm.tables import read_table
from jobmart.llm.words import blocks
from jobmart.session import without_estimate

KINDS = ("email", "ip", "card", "phone", "secret")
BASE = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A value that may be an identifier: eight characters or more, a digit among them.
_VALUE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{8,}")
#: What stands before it: a word and signs, one of which sets a value apart.
_CONTEXT = re.compile(r"([^\W\d_]{2,20})([\s\W]{0,8}[=:#\"'(<\[][\s\W]{0,8})$")
#: Values that are seeds: 32 characters or more with letters and digits.
_SEED = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9])[A-Za-z0-9]{32,}")

#: Words before values that look random but are no secret.
PUBLIC = {"checksum", "checksums", "commit", "digest", "etag", "fingerprint", "hash", "integrity", "revision", "sha"}

ROUNDS = 3
TRUSTED = 0.7
#: Seeds under a trusted pattern, at least.
FEWEST_SEEDS = 3
#: Patterns that are broadcast, at most; more are joined with the contexts.
MOST_BROADCAST = 50_000
#: Columns that the join adds to documents for a while.
KEY, OWN = "_text_key", "_trusted_patterns"

Span = tuple[str, int, int]
Patterns = set[str] | DataFrame


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outward from each @, so long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans of fixed formats, by kind and then by start."""
    found = [("email", a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        d = _digits(m[0])
        if 16 <= len(d) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def contexts(text: str) -> Iterator[tuple[str, int, int]]:
    """Pattern, start and end of every value that stands in a context, but for
    those that name a checksum or the like."""
    for m in _VALUE.finditer(text):
        before = _CONTEXT.search(text[max(0, m.start() - 40):m.start()])
        if before and before[1].lower() not in PUBLIC:
            yield before[1].lower() + re.sub(r"\s+", "", before[2]), *m.span()


def secrets(text: str, patterns: set[str], taken: list[Span]) -> list[Span]:
    """Values that trusted patterns mark, outside the spans already taken."""
    return [("secret", a, b) for pattern, a, b in contexts(text)
            if pattern in patterns and not any(a < e and s < b for _, s, e in taken)]


def _candidates(column: pa.Array) -> Iterator[tuple[int, str]]:
    """The texts that have a digit or an @; no other can hold a span."""
    marks = np.zeros(256, np.int64)
    marks[[*range(48, 58), 64]] = 1
    for block in blocks(column):
        seen = np.append(0, np.cumsum(marks[block.data]))[block.offsets]
        for k in np.flatnonzero(np.diff(seen)):
            yield block.first + int(k), block.text(k)


def trusted_patterns(docs: DataFrame, most: int = MOST_BROADCAST) -> Patterns:
    """Patterns that mark identifiers, learned from all documents: a set, or a
    table with the column pattern where there are more than most.

    Whatever value a trusted pattern marks is a seed for the others, until no
    further pattern is trusted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = {(pattern, hashlib.blake2b(text[a:b].encode(), digest_size=12).hexdigest(),
                      bool(_SEED.fullmatch(text[a:b])))
                     for _, text in _candidates(batch.column("text")) for pattern, a, b in contexts(text)}
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*sorted(edges))],
                                                 ["pattern", "value", "seed"])

    edges = (docs.select("text").mapInArrow(run, "pattern string, value string, seed boolean")
             .distinct().checkpoint())
    number = 0
    while True:
        trusted = _trusted(edges).checkpoint()
        before, number = number, trusted.count()
        if number == before:
            break
        marked = edges.join(trusted, "pattern").select("value").distinct().withColumn("marked", F.lit(True))
        edges = without_estimate(edges.join(marked, "value", "left").select(
            "pattern", "value", (F.col("seed") | F.col("marked").isNotNull()).alias("seed")).checkpoint())
    return trusted if number > most else {r["pattern"] for r in trusted.collect()}


def _trusted(edges: DataFrame) -> DataFrame:
    """The patterns that confidence from the seeds among their values reaches."""
    score = F.col("seed").cast("double")
    scored = edges.withColumn("score", score)
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 0.5)).alias("trust"), F.sum(score).alias("seeds"))
        values = (edges.join(patterns, "pattern").groupBy("value")
                  .agg((1 - F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999)))))).alias("found")))
        scored = edges.join(values, "value").select(
            "pattern", "value", "seed", F.greatest(score, "found").alias("score"))
    return patterns.where((F.col("trust") >= TRUSTED) & (F.col("seeds") >= FEWEST_SEEDS)).select("pattern")


def _with_patterns(docs: DataFrame, patterns: Patterns) -> tuple[DataFrame, Callable[[pa.RecordBatch], Sequence[set[str]]]]:
    """The documents, and a function that gives for each row of a batch of them
    the trusted patterns to look for.  A table of patterns is joined with the
    contexts; each document then brings its own patterns in the column OWN."""
    if isinstance(patterns, set):
        shared = docs.sparkSession.sparkContext.broadcast(patterns)
        return docs, lambda batch: [shared.value] * batch.num_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key").to_pylist()
            found = sorted({(key[row], pattern) for row, text in _candidates(batch.column("text"))
                            for pattern, _, _ in contexts(text)})
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["key", "pattern"])

    key = F.xxhash64("text")
    own = (docs.select(key.alias("key"), "text").mapInArrow(run, "key bigint, pattern string").distinct()
           .join(patterns, "pattern").groupBy(F.col("key").alias(KEY)).agg(F.collect_list("pattern").alias(OWN)))
    return (docs.join(own, key == F.col(KEY), "left").drop(KEY),
            lambda batch: [set(x or ()) for x in batch.column(OWN).to_pylist()])


def _text(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame, patterns: Patterns) -> DataFrame:
    """Per document the number of spans of each kind and all spans as
    kind:start:end in code points.  A null or empty text has none."""
    empty = hashlib.sha256(b"").hexdigest()
    fields = ", ".join(f"n_{k} bigint" for k in KINDS)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string(
        f"{fields}, base_sha256 string, spans string").fields])
    docs, trusted = _with_patterns(docs.select("doc_id", "text"), patterns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, own = batch.num_rows, trusted(batch)
            number = {k: np.zeros(n, np.int64) for k in KINDS}
            sha, spans = [empty] * n, [""] * n
            for row, value in _candidates(batch.column("text")):
                base = base_spans(value)
                found = base + secrets(value, own[row], base)
                for kind, _, _ in found:
                    number[kind][row] += 1
                sha[row], spans[row] = hashlib.sha256(_text(base).encode()).hexdigest(), _text(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, [*number.values(), sha, spans])], schema.names)

    return docs.mapInArrow(run, schema)


def masked(text: str, patterns: set[str]) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    base = base_spans(text)
    out, done = [], 0
    for kind, a, b in sorted(base + secrets(text, patterns, base), key=lambda s: (s[1], -s[2])):
        if a >= done:
            out += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, b)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, patterns: Patterns) -> DataFrame:
    """The documents with masked texts and all their columns; n_chars, where
    it is a column, follows the text."""
    names = docs.columns
    joined, trusted = _with_patterns(docs, patterns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = trusted(batch)
            batch = batch.select(names)
            column = batch.column("text")
            new = {row: masked(text, own[row]) for row, text in _candidates(column)}
            if new:
                rows = pa.array(np.isin(np.arange(len(column)), list(new)))
                column = pc.replace_with_mask(column, rows, pa.array(
                    [new[k] for k in sorted(new)], column.type))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    out = joined.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns and isinstance(docs.schema["n_chars"].dataType, T.IntegralType):
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of all documents."""
    docs = read_table(spark, folder, "documents")
    return personal_data(docs, trusted_patterns(docs))
