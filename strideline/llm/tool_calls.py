"""Formatting chats with tool calls as canonical JSON.

Calls and results are linked by identifier with a hash join.  Calls are placed
in steps: a call whose arguments use the result of another comes in a later
step.  Arguments are checked against the schema of their tool, and every message
becomes one line of JSON with sorted keys and no spare spaces, so equal messages
are equal texts.  Rows stay rows of their conversation; no conversation is
gathered in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.sinks import materialize

CALL = ["conv_id", "call_id"]
REFERENCE = r"\$\{([^{}]+)\}"  # in arguments, stands for the result of the call it names

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_error(value: Any, schema: dict, path: str = "arguments") -> str | None:
    """The first way in which a value departs from a JSON schema, or None.

    Known keywords: type, enum, minimum, maximum, properties, required,
    additionalProperties (true or false) and items."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{path} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is not one of the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := sorted(set(schema.get("required", ())) - set(value)):
            return f"{path} lacks {missing[0]}"
        if schema.get("additionalProperties") is False and (more := sorted(set(value) - set(known))):
            return f"{path} has the unknown key {more[0]}"
        return next((e for k in sorted(value) if k in known and (e := schema_error(value[k], known[k], f"{path}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((e for i, v in enumerate(value) if (e := schema_error(v, schema["items"], f"{path}[{i}]"))), None)
    return None


def canonical_json(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def call_line(call_id: str | None, name: str | None, arguments: str | None, step: int | None, result: str | None,
              schemas: dict[str, dict]) -> tuple[str, str | None]:
    """Canonical JSON of a call with its result, and what is wrong with it."""
    try:
        value = json.loads(arguments or "", parse_constant=_reject)
        error = schema_error(value, schemas[name]) if name in schemas else "unknown tool"
    except (ValueError, RecursionError):
        value, error = arguments, "arguments are not JSON"
    if step is None:
        error = "calls wait for each other"
    return canonical_json({"role": "assistant", "tool_call": {"id": call_id, "name": name, "arguments": value}, "result": result}), error


def _format(batches: Iterator[pa.RecordBatch], schemas: dict[str, dict]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines, errors = [], []
        for row in batch.to_pylist():
            if row["kind"] == "call":
                line, error = call_line(row["call_id"], row["name"], row["arguments"], row["step"], row["content"], schemas)
                error = error or (None if row["linked"] else "no result")
            else:
                line = canonical_json({"role": row["name"], "content": row["content"]} | ({"id": row["call_id"]} if row["kind"] == "result" else {}))
                error = ("repeated result" if row["linked"] else "no call") if row["kind"] == "result" else None
            lines.append(line)
            errors.append(error)
        kept = [batch.column(c) for c in ("conv_id", "turn", "position", "step", "kind", "call_id")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(lines, pa.string()), pa.array(errors, pa.string())],
                                         ["conv_id", "turn", "position", "step", "kind", "call_id", "line", "error"])


def place_calls(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of each call that can be placed.

    Step 0 uses no other call of its conversation, step n one of step n - 1 at
    the latest.  Each pass places one step, so passes are as many as the longest
    chain of calls; calls in a circle, or behind one, stay without a step."""
    known = materialize(calls.where("conv_id is not null and call_id is not null").groupBy(*CALL).agg(
        F.array_distinct(F.flatten(F.collect_list(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE))))).alias("uses")), "calls")
    uses = known.select("conv_id", "call_id", F.explode("uses").alias("used")).join(
        known.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"])
    placed = known.join(uses, CALL, "left_anti").select(*CALL, F.lit(0).alias("step"))
    waiting = materialize(uses, "calls-waiting")
    out, step = materialize(placed, "calls-placed"), 0
    while not waiting.isEmpty():
        newest = out.where(F.col("step") == step).select("conv_id", F.col("call_id").alias("used"))
        if newest.isEmpty():
            break
        left = materialize(waiting.join(newest, ["conv_id", "used"], "left_anti"), "calls-waiting")
        step += 1
        free = waiting.select(*CALL).distinct().join(left, CALL, "left_anti").withColumn("step", F.lit(step))
        out, waiting = materialize(out.unionByName(free), "calls-placed"), left
    return out


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message, call, unlinked and repeated result, with its JSON ``line``.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (array of ``id``, ``name``, ``arguments`` as JSON text) and ``tool_call_id``
    (set on results).  Sorted by ``turn``, ``step`` and ``position``, the lines of
    a conversation are its training text.  The first result of a call stands in
    the call's line; every further one has a row of its own with the call's
    identifier.  ``error`` says what is wrong: arguments that don't fit the schema
    or aren't JSON, an unknown tool, a missing call or result, a repeated result,
    calls that wait for each other.  Null texts
    are null in JSON.  Rows without a conversation are formatted but never
    linked; calls that share an identifier share its result."""
    spark = messages.sparkSession
    ship_package(spark)
    rows = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    calls = rows.select("conv_id", "turn", F.posexplode("tool_calls").alias("position", "call")).select(
        "conv_id", "turn", "position", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"), F.col("call.arguments").alias("arguments"))
    order = Window.partitionBy(*CALL).orderBy("turn", "text", "role")
    results = rows.where("conv_id is not null and tool_call_id is not null").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn", "role", "text").withColumn("again", F.lag(F.lit(True), 1, False).over(order))
    first = results.where("not again").select(*CALL, F.struct("text").alias("result"))
    linked = (calls.join(place_calls(calls), CALL, "left").join(first.hint("shuffle_hash"), CALL, "left")
              .select("conv_id", "turn", "position", "step", F.lit("call").alias("kind"), "call_id", "name", "arguments",
                      F.col("result.text").alias("content"), F.col("result").isNotNull().alias("linked")))
    plain = {"position": F.lit(-1), "step": F.lit(0), "arguments": F.lit(None).cast("string")}
    others = results.join(calls.select(*CALL, F.lit(True).alias("called")).distinct(), CALL, "left").where("again or called is null").select(
        "conv_id", "turn", F.lit("result").alias("kind"), "call_id", F.col("role").alias("name"), F.col("text").alias("content"),
        F.col("called").isNotNull().alias("linked")).withColumns(plain)
    # Results without a conversation have no call to look for.
    said = rows.where("if(tool_call_id is null, text is not null or coalesce(size(tool_calls), 0) <= 0, conv_id is null)").select(
        "conv_id", "turn", F.when(F.col("tool_call_id").isNull(), "message").otherwise("result").alias("kind"), F.col("tool_call_id").alias("call_id"),
        F.col("role").alias("name"), F.col("text").alias("content"), F.lit(False).alias("linked")).withColumns(plain)
    return linked.unionByName(others).unionByName(said).mapInArrow(partial(_format, schemas=schemas),
        "conv_id long, turn long, position int, step int, kind string, call_id string, line string, error string")
