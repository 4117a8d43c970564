"""Linking tool calls in conversations to their results.

Calls and results meet in a join on their identifier. A call may need results
of other calls, so calls are put in an order in which every call follows those
it needs. Arguments are checked against the tool's schema, and each linked call
is written as canonical JSON: keys sorted, no spare spaces.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from ..operators.sequence import prefix_combine
from ..sources.sinks import cut_lineage
from .frames import add_columns

# A tool's schema: its fields, each with a type and whether it is required.
Schema = Mapping[str, tuple[str, bool]]
_TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list}
_TURNS_AT_ONCE = 1000


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def fault(schema: Schema | None, arguments: str | None) -> str | None:
    """What is wrong with a call's arguments, or None."""
    if schema is None:
        return "unknown tool"
    try:
        given = json.loads(arguments or "")
    except ValueError:
        return "not JSON"
    if not isinstance(given, dict):
        return "not an object"
    for name, (kind, required) in sorted(schema.items()):
        if name not in given:
            if required:
                return f"missing {name}"
        elif not isinstance(given[name], _TYPES[kind]) or isinstance(given[name], bool) and kind in ("number", "integer"):
            return f"{name} is no {kind}"
    unknown = sorted(set(given) - set(schema))
    return f"unexpected {unknown[0]}" if unknown else None


def depths(calls: DataFrame) -> DataFrame:
    """Calls (``call_id``) with ``depth``: 0, or one more than the deepest call that they need.

    ``needs`` is an array of call ids; ids that no call has are ignored. Each
    round places the calls whose needs all have a place and drops the needs
    that this meets, so there are as many rounds as the longest chain has
    calls, over fewer rows each. Calls in or behind a circle are left out.
    """
    known = calls.select("call_id").where(F.col("call_id").isNotNull()).distinct()
    needs = calls.select("call_id", F.explode("needs").alias("need")).where(F.col("call_id").isNotNull()).distinct()
    waiting = cut_lineage(needs.join(known.withColumnRenamed("call_id", "need"), "need", "left_semi"))
    ready = cut_lineage(known.join(waiting, "call_id", "left_anti").withColumn("depth", F.lit(0)))
    placed, depth = ready, 0
    while not (ready.isEmpty() or waiting.isEmpty()):
        depth += 1
        rest = cut_lineage(waiting.join(ready.select(F.col("call_id").alias("need")), "need", "left_anti"))
        freed = waiting.select("call_id").distinct().join(rest, "call_id", "left_anti")
        waiting, ready = rest, cut_lineage(freed.withColumn("depth", F.lit(depth)))
        placed = placed.union(ready)
    return placed


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Schema]) -> DataFrame:
    """One row per call: ``conv_id``, ``position``, ``call_id``, ``status``, ``json``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON text) and ``needs``; ``results`` has ``call_id`` and ``content``.
    ``position`` counts a conversation's calls from 1 in an order in which every
    call follows those it needs, earlier turns first. ``status`` is ``ok``,
    ``no result``, ``circular`` or what is wrong with the arguments; ``json`` is
    null unless the status is ``ok``. Calls without an identifier have no result.
    Of several results, the smallest content in code-point order counts.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))
    answer = results.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(F.min(F.struct("content")).alias("result"))
    linked = cut_lineage(calls.join(depths(calls), "call_id", "left").join(answer, "call_id", "left"))
    # Circular calls come last. Buckets follow the order, so no conversation is numbered in one piece.
    ordered = linked.withColumn("_depth", F.coalesce("depth", F.lit((1 << 31) - 1)).cast("long")).withColumn(
        "_conv", F.xxhash64("conv_id")
    ).withColumn("_turn", F.coalesce("turn", F.lit(0)).cast("long")).withColumn("_id", F.coalesce("call_id", F.lit("")))
    bucket = F.shiftleft("_depth", 32) + F.floor(F.col("_turn") / _TURNS_AT_ONCE)
    numbered = prefix_combine(ordered, ["_conv"], ["_depth", "_turn", "_id"], bucket, F.lit(1), "sum", "position")
    at = {c: i for i, c in enumerate(numbered.columns)}
    schemas = {k: dict(v) for k, v in schemas.items()}

    def write(batch: pa.RecordBatch) -> list[pa.Array]:
        status, out = [], []
        columns = [batch.column(at[c]).to_pylist() for c in ("call_id", "name", "arguments", "result", "depth")]
        for call_id, name, arguments, result, depth in zip(*columns):
            wrong = fault(schemas.get(name), arguments)
            wrong = wrong or ("circular" if depth is None and call_id is not None else None) or ("no result" if result is None else None)
            status.append(wrong or "ok")
            call = None if wrong else {"id": call_id, "name": name, "arguments": json.loads(arguments), "result": result["content"]}
            out.append(call and canonical(call))
        return [pa.array(status, pa.string()), pa.array(out, pa.string())]

    fields = [StructField("status", StringType()), StructField("json", StringType())]
    return add_columns(numbered, fields, write).select("conv_id", F.col("position").cast("long"), "call_id", "status", "json")
