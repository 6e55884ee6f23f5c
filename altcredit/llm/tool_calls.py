"""Link tool calls in conversations to their results.

Calls and results are joined by conversation and call id.  A call's arguments
may name the result of another call as ``"${id}"``; such references decide the
order in which calls can run.  Arguments are checked against the tools'
schemas, and every call is written with its result as canonical JSON: sorted
keys, no blanks, plain Unicode.

Where all references of a conversation look back, the order of writing is a
valid order already.  Only conversations with a reference that looks ahead are
ordered in rounds: calls that wait for nothing come first, then those that
waited for them.  A conversation of any size is spread over all tasks.

Defined cases: an id that a conversation uses for several calls means the
first; the same holds for results.  Later calls and results of that id are
rows of their own, with that problem named.  A call without result, or a
result without call, is returned with that problem named too.  References to
unknown calls are problems and don't wait; calls that wait for each other have
no ``stage``.  Rows without conversation or call id link to nothing and are
returned one by one.  Empty tables give an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from altcredit.llm.inputs import stored

REFERENCE = r'"\$\{([^}"]*)\}"'
KEY = ["conv_id", "call_id"]

TYPES = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def argument_problems(arguments: object, schema: dict | None, at: str = "") -> list[str]:
    """Where ``arguments`` depart from a JSON schema (types, properties, required, items, enum)."""
    if schema is None:
        return ["unknown tool"]
    if isinstance(arguments, str) and arguments.startswith("${") and at:
        return []  # another call's result, unknown before that call has run
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(TYPES[k](arguments) for k in kinds):
        return [f"{at or 'arguments'}: not {' or '.join(kinds)}"]
    found = [] if arguments in schema.get("enum", [arguments]) else [f"{at}: not an allowed value"]
    if isinstance(arguments, dict):
        known = schema.get("properties", {})
        found += [f"{at}{name}: missing" for name in schema.get("required", []) if name not in arguments]
        for name in sorted(arguments):
            if name in known:
                found += argument_problems(arguments[name], known[name], f"{at}{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}{name}: unknown")
    if isinstance(arguments, list) and "items" in schema:
        found += [p for i, v in enumerate(arguments) for p in argument_problems(v, schema["items"], f"{at}[{i}]")]
    return found


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _serialise(schemas: dict[str, dict]):
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written, problems = [], []
            for row in batch.select(["call_id", "name", "arguments", "result", "problems"]).to_pylist():
                found, arguments = row["problems"], None
                if "no call" not in found:
                    try:
                        arguments = json.loads(row["arguments"] or "")
                        found = found + argument_problems(arguments, schemas.get(row["name"]))
                    except (ValueError, RecursionError):
                        found = found + ["arguments: not JSON"]
                        arguments = row["arguments"]
                problems.append(found)
                written.append(canonical({"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["result"]}))
            kept = batch.drop_columns(["name", "arguments", "result", "problems"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(problems, pa.list_(pa.string())), pa.array(written, pa.string())],
                names=[*kept.schema.names, "problems", "linked"])

    return serialise


def _stages(waits: DataFrame) -> DataFrame:
    """``row`` and ``stage`` of calls that wait (for the row in ``needs``); null for those in a circle."""
    left, done, stage = stored(waits), None, 0
    while not left.isEmpty():
        stage += 1
        open_calls = left.select("row").distinct()
        still = stored(left.join(open_calls.withColumnRenamed("row", "needs"), "needs", "left_semi").select(*left.columns))
        circle = still.count() == left.count()
        free = open_calls if circle else open_calls.join(still.select("row").distinct(), "row", "left_anti")
        free = free.withColumn("stage", F.lit(None if circle else stage).cast("int"))
        done = free if done is None else done.unionByName(free)
        if circle:
            break
        left = still
    return done if done is not None else waits.select("row", F.lit(None).cast("int").alias("stage"))


def _numbered(rows: DataFrame, *columns: str) -> DataFrame:
    return stored(rows.select(*KEY, *columns, F.monotonically_increasing_id().alias("row")))


def _first(rows: DataFrame, *columns: str) -> DataFrame:
    """The row that each id means.  Copies of an id meet as one row per task."""
    first = F.min(F.struct(*columns, "row")).alias("first")
    return rows.dropna(subset=KEY).groupBy(*KEY).agg(first).select(*KEY, "first.*")


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call and lone result: ``conv_id``, ``call_id``, ``turn``, ``stage``, ``problems``, ``linked``.

    ``calls`` has conv_id, call_id, turn, name and arguments (JSON text);
    ``results`` has conv_id, call_id, turn and result.  ``schemas`` maps tool
    names to JSON schemas.  Within a conversation, calls can run in the order
    of ``stage`` and then ``turn``.
    """
    calls = _numbered(calls, "turn", "name", "arguments")
    results = _numbered(results, "turn", "result")
    meant = stored(_first(calls, "turn", "name", "arguments").select(*KEY, "turn", "row"))
    answers = _first(results, "turn", "result").select(*KEY, "result", F.col("row").alias("result_row"))
    links = meant.select(*KEY, "row").join(answers, KEY, "full")

    needs = F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))
    references = calls.select("row", "conv_id", "turn", F.explode(needs).alias("id"))
    targets = meant.select("conv_id", F.col("call_id").alias("id"), F.col("turn").alias("needs_turn"), F.col("row").alias("needs"))
    references = stored(references.join(targets, ["conv_id", "id"], "left"))
    unknown = references.filter("needs IS NULL").groupBy("row").agg(
        F.array_sort(F.transform(F.collect_set("id"), lambda n: F.concat(F.lit("no such call: "), n))).alias("unknown"))
    ahead = references.filter("needs_turn >= turn").select("conv_id").distinct()
    waits = references.filter("needs IS NOT NULL").join(ahead, "conv_id", "left_semi").select("row", "needs")
    stages = _stages(waits).withColumn("circle", F.col("stage").isNull())

    problem = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    again = problem(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull() & F.col("is_first").isNull(), "id used before")
    circle = F.coalesce("circle", F.lit(False))
    linked = links.filter("row IS NOT NULL").select("row", "result", "result_row", F.lit(True).alias("is_first"))
    called = calls.join(linked, "row", "left").join(unknown, "row", "left").join(stages, "row", "left").select(
        *KEY, "turn", F.when(~circle, F.coalesce("stage", F.lit(0))).alias("stage"), "name", "arguments", "result",
        F.concat(problem(F.col("result_row").isNull(), "no result"), again, problem(circle, "waits for itself"),
                 F.coalesce("unknown", F.array().cast("array<string>"))).alias("problems"))
    answered = links.filter("result_row IS NOT NULL").select(
        F.col("result_row").alias("row"), F.col("row").isNotNull().alias("has_call"), F.lit(True).alias("is_first"))
    text = F.lit(None).cast("string")
    alone = results.join(answered, "row", "left").filter(~F.coalesce("has_call", F.lit(False))).select(
        *KEY, "turn", F.lit(None).cast("int").alias("stage"), text.alias("name"), text.alias("arguments"), "result",
        F.concat(F.array(F.lit("no call")), again).alias("problems"))
    rows = called.unionByName(alone)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in (*KEY, "turn", "stage"))
    return rows.mapInArrow(_serialise(schemas), f"{kept}, problems array<string>, linked string")
