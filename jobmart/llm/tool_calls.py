"""Tool calls of conversations as training records.

Calls meet their results in a join on the identifier, get an order in which
every call stands after the one whose result it needs, are validated against
the tools' schemas and written as canonical JSON.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.session import without_estimate

_TYPES = {"string": str, "boolean": bool, "integer": int, "number": (int, float), "object": dict, "array": list,
          "null": type(None)}


def _is(value, kind: str) -> bool:
    """Whether a value has a JSON type; true and false are no numbers, and a
    type that JSON schemas don't know allows everything."""
    return isinstance(value, _TYPES.get(kind, object)) and (not isinstance(value, bool) or kind not in ("integer", "number"))


def argument_problem(arguments: str | None, schema: str | None) -> str | None:
    """What keeps arguments from fitting a tool's JSON schema, or None.

    The schema may name required fields, and properties with a type, or a list
    of types, and an enum; with additionalProperties false no other field is
    allowed.  NaN and numbers beyond a double's range are no JSON."""
    if schema is None:
        return "unknown tool"
    try:
        values = json.loads(arguments or "")
        canonical(values)
    except (ValueError, RecursionError):
        return "arguments are no JSON"
    if not isinstance(values, dict):
        return "arguments are no object"
    try:
        wanted = json.loads(schema)
    except ValueError:
        wanted = None
    if not isinstance(wanted, dict):
        return "the tool's schema is no JSON object"
    properties = wanted.get("properties", {})
    for name in sorted(set(wanted.get("required", [])) - values.keys()):
        return f"missing {name}"
    for name, value in sorted(values.items()):
        own = properties.get(name)
        if own is None:
            if wanted.get("additionalProperties", True) is False:
                return f"unexpected {name}"
            continue
        kinds = own.get("type", [])
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(_is(value, kind) for kind in kinds):
            return f"{name} is no {' or '.join(kinds)}"
        if "enum" in own and value not in own["enum"]:
            return f"{name} has an unknown value"
    return None


def escaped(text: str) -> str:
    """Halves of surrogate pairs, which UTF-8 can't hold, as JSON writes them."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no spare white space."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def call_levels(calls: DataFrame) -> DataFrame:
    """The level of each call (conv_id, call_id, after): 0 without a call
    before it, else one more than that call's.  Null marks calls in or behind
    a circle.

    Every round doubles the distance that a call looks back, so a chain of a
    million calls takes twenty rounds."""
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    steps = (calls.join(known, ["conv_id", "after"], "left_semi")
             .select("conv_id", "call_id", "after", F.lit(1).cast("long").alias("level")))
    steps = calls.select("conv_id", "call_id").join(steps, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "after", F.coalesce("level", F.lit(0)).alias("level")).checkpoint()
    longest = steps.count()
    reach = 1
    while reach <= longest and not steps.where("after is not null").isEmpty():
        back = steps.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"),
                            F.col("level").alias("more"))
        steps = without_estimate(steps.join(back, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.col("next").alias("after"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")).checkpoint())
        reach *= 2
    return steps.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: its result, level, problem and canonical record.

    calls has conv_id, turn, call_id, name, arguments (JSON) and after, the
    call whose result it needs or null; results has conv_id, call_id and
    content; schemas has name and schema.  Sort a conversation by level, turn
    and call_id to read it in order.  Rows without conv_id or call_id can't be
    linked and are left out; of repeated identifiers the smallest row counts;
    a call that needs an unknown call starts at level 0."""
    keys = ["conv_id", "call_id"]
    rest = ["turn", "name", "arguments", "after"]
    calls = (calls.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct(*rest)).alias("c"))
             .select(*keys, *[F.col(f"c.{x}").alias(x) for x in rest]).checkpoint())
    results = (results.dropna(subset=keys).groupBy(*keys)
               .agg(F.min(F.struct("content")).alias("r")).select(*keys, "r"))
    schemas = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = (calls.join(results, keys, "left").join(call_levels(calls), keys, "left")
              .join(schemas, "name", "left")
              .select(*keys, "turn", "name", "arguments", "schema", "level", F.col("r").isNotNull().alias("answered"),
                      F.col("r.content").alias("content")))
    passed = ["conv_id", "call_id", "turn", "name", "level"]
    schema = linked.select(*passed, F.lit(False).alias("valid"), F.lit("").alias("problem"), F.lit("").alias("record")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, records = [], []
            for r in batch.to_pylist():
                problem = argument_problem(r["arguments"], r["schema"])
                if problem is None and r["level"] is None:
                    problem = "calls need each other"
                if problem is None and not r["answered"]:
                    problem = "no result"
                problems.append(escaped(problem or ""))
                records.append("" if problem else canonical(
                    {"id": r["call_id"], "name": r["name"], "arguments": json.loads(r["arguments"]),
                     "result": r["content"]}))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in passed], pa.array([not p for p in problems], pa.bool_()),
                 pa.array(problems, pa.string()), pa.array(records, pa.string())], schema.names)

    return linked.mapInArrow(run, schema)
