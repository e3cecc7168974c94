"""Link tool calls in conversations to their results, with DataFrame functions only.

Messages are rows with `conv_id`, `turn`, `role` and `text`. A system message may declare
tools, an assistant message may make calls and a tool message gives one result, each as JSON:

    system     {"tools": [{"name", "parameters": {"properties": {name: {"type"}}, "required": [...]}}]}
    assistant  {"tool_calls": [{"id", "name", "arguments": {...}}]}
    tool       {"tool_call_id", "content"}

An argument {"$result": id} stands for the result of another call, which must come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.operators.asof import latest_at_or_before
from tripspark.session import checkpoint_dir

TOOLS = "tools array<struct<name:string,parameters:struct<properties:map<string,struct<type:string>>,required:array<string>>>>"
CALLS = "tool_calls array<struct<id:string,name:string,arguments:variant>>"
RESULT = "tool_call_id string, content variant"
# JSON schema types and how the types of parsed values start.
VALUE_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}
KEY = ["conv_id", "call_id", "turn"]


def _parsed(messages: DataFrame, role: str, schema: str) -> DataFrame:
    valid = messages.where((F.col("role") == role) & F.try_parse_json("text").isNotNull())
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn")
    return valid.select("conv_id", turn, F.from_json("text", schema).alias("_m")).select("conv_id", "turn", "_m.*")


def _problems(arguments: Column, tool: Column) -> Column:
    """What is wrong with the arguments of a call; a reference to another result fits any type."""
    types = F.from_json(F.to_json(arguments), "map<string,variant>")
    properties = F.map_entries(F.coalesce(tool.properties, F.create_map().cast("map<string,struct<type:string>>")))
    missing = F.transform(F.filter(F.coalesce(tool.required, F.array().cast("array<string>")), lambda name: F.coalesce(~F.map_contains_key(types, name), F.lit(True))),
                          lambda name: F.concat(F.lit("missing "), name))
    pattern = F.create_map(*[F.lit(x) for pair in VALUE_TYPES.items() for x in pair])

    def wrong(entry: Column) -> Column:
        value = F.try_element_at(types, entry.key)
        expected = F.try_element_at(pattern, entry.value.type)
        fits = F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), expected, F.lit(")")))
        return value.isNotNull() & expected.isNotNull() & ~fits & ~F.to_json(value).startswith('{"$result":')

    mistyped = F.transform(F.filter(properties, wrong), lambda entry: F.concat(F.lit("wrong type of "), entry.key))
    return F.concat(missing, mistyped)


def calls_meant(calls: DataFrame, mentions: DataFrame) -> DataFrame:
    """The call that each mention of an id (`conv_id`, `call_id`, `turn`) means, as `call_turn`.

    Ids may start anew in every turn, so it is the latest call of that id up to the mention, or
    the first one if all come later. An id that no call has gives no row.
    """
    ids = ["conv_id", "call_id"]
    first = calls.groupBy(*ids).agg(F.min("turn").alias("first"))
    return latest_at_or_before(mentions, calls, ids, "turn").join(first, ids).select(*KEY, F.coalesce("latest", "first").alias("call_turn"))


def order_calls(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """`depth` of each call: 0 if it needs no other result, else one more than the deepest call needed.

    Sorting by it is a topological order. `needs` names the calls needed as `needed` and
    `needed_turn`. Each round settles the calls whose needs are all settled. Calls that need each
    other, or a call that does not exist, get no row.
    """
    settled = calls.where(F.size("needs") == 0).select(*KEY, F.lit(0).alias("depth")).checkpoint()
    waiting = needs.checkpoint()
    while not waiting.isEmpty():
        known = settled.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("needed_turn"), "depth")
        state = waiting.join(known, ["conv_id", "needed", "needed_turn"], "left").groupBy(*KEY).agg(
            F.max("depth").alias("deepest"), F.count_if(F.col("depth").isNull()).alias("open"))
        ready = state.where(F.col("open") == 0).select(*KEY, (F.col("deepest") + 1).alias("depth")).checkpoint()
        if ready.isEmpty():
            break
        settled = settled.union(ready)
        waiting = waiting.join(ready, KEY, "left_anti").checkpoint()
    return settled


def link_tool_calls(messages: DataFrame) -> DataFrame:
    """One row per call, or per result without one, with what was asked and answered.

    Returns `conv_id`, `call_id`, `turn`, `place` (of the call in its message), `depth` (see
    `order_calls`; sort a conversation by depth, turn and place), `status` (`answered`,
    `unanswered` or `no call`), `problems` with the arguments, and `json`, the call and its
    result with sorted keys and no blanks. An id may return in later turns; results and
    references then mean the call that `calls_meant` names, and a call that refers to its own id
    means an earlier one. Of calls that share an id within a message, and of several results of
    a call, the first counts. Calls without an id are named by turn and place. Messages without
    a turn have turn -1. Texts that are no JSON of the forms above, and nulls, are ordinary
    messages and ignored.
    """
    checkpoint_dir(messages.sparkSession)
    tools = (_parsed(messages, "system", TOOLS).select("conv_id", "turn", F.explode("tools").alias("tool")).groupBy("conv_id", F.col("tool.name").alias("name"))
             .agg(F.min_by("tool.parameters", "turn").alias("tool"), F.lit(True).alias("declared")))
    made = _parsed(messages, "assistant", CALLS).select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).where("call IS NOT NULL")
    named = F.coalesce(F.col("call.id"), F.concat_ws(":", F.lit("turn"), "turn", "place"))
    calls = (made.groupBy("conv_id", named.alias("call_id"), "turn")
             .agg(F.min(F.struct("place", F.col("call.name").alias("name"), F.to_json("call.arguments").alias("arguments"))).alias("_c")).select(*KEY, "_c.*"))
    answers = _parsed(messages, "tool", RESULT).where("tool_call_id IS NOT NULL").withColumnRenamed("tool_call_id", "call_id")

    needed = F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(r'\{"\$result":"([^"]*)"\}'), F.lit(1))
    ids = calls.select(*KEY, F.array_distinct(needed).alias("needs")).checkpoint()
    needs = ids.select(*KEY, F.explode("needs").alias("needed")).withColumn("until", F.col("turn") - (F.col("needed") == F.col("call_id")).cast("long"))
    mentions = needs.select("conv_id", F.col("needed").alias("call_id"), F.col("until").alias("turn")).union(answers.select(*KEY))
    meant = calls_meant(ids, mentions).checkpoint()
    targets = meant.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("until"), F.col("call_turn").alias("needed_turn"))
    depths = order_calls(ids, needs.join(targets, ["conv_id", "needed", "until"], "left").drop("until"))
    results = (answers.join(meant, KEY, "left").groupBy("conv_id", "call_id", F.col("call_turn").alias("turn"))
               .agg(F.min(F.struct("turn", F.to_json("content").alias("content"))).alias("_r")).select(*KEY, F.col("_r.turn").alias("result_turn"), "_r.content"))
    linked = calls.join(depths, KEY, "left").join(results, KEY, "full").join(tools, ["conv_id", "name"], "left")
    arguments = F.try_parse_json("arguments")
    problems = (F.when(F.col("turn").isNull(), F.array().cast("array<string>")).when(F.col("declared").isNull(), F.array(F.lit("unknown tool")))
                .otherwise(_problems(arguments, F.col("tool"))))
    record = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", F.try_parse_json("content").alias("result")))
    status = F.when(F.col("turn").isNull(), "no call").when(F.col("result_turn").isNull(), "unanswered").otherwise("answered")
    return linked.select("conv_id", "call_id", F.coalesce("turn", "result_turn").alias("turn"), "place", "depth", status.alias("status"), problems.alias("problems"), record.alias("json"))
