"""Turn the tool calls of conversations into canonical JSON, in an order that
respects which call uses the result of which."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import work_dir

#: How Spark names the JSON values that a schema type allows.
TYPES = {
    "string": "STRING", "integer": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*",
}
#: Whole numbers written with a point, outside of strings, which are matched as a whole.
POINT_ZERO = r'("(?:[^"\\]|\\.)*+")|(\d)\.0+(?![0-9Ee])'
#: A string argument "$call:ID" stands for the result of the call ID.
REFERENCE = r'"\$call:([^"]+)"'


def argument_error(tool: Column, arguments: Column, schemas: dict[str, dict]) -> Column:
    """What is wrong with a call's parsed arguments; NULL if nothing is.

    ``schemas`` has a JSON schema for each tool: type ``object`` with
    ``properties`` (each with a ``type``), ``required`` and ``additionalProperties``.
    References to other calls fit every type.
    """
    errors = F.when(~F.coalesce(tool.isin(*schemas), F.lit(False)), "unknown tool").when(arguments.isNull(), "arguments are no JSON").when(~F.schema_of_variant(arguments).startswith("OBJECT<"), "arguments are no object")
    keys = F.json_object_keys(F.to_json(arguments))
    for name, schema in sorted(schemas.items()):
        properties, own = schema.get("properties", {}), tool == name
        for key in schema.get("required", []):
            errors = errors.when(own & ~F.array_contains(keys, key), f"{key} is missing")
        for key, rule in sorted(properties.items()):
            value = F.variant_get(arguments, f"$['{key}']", "variant")
            fits = F.schema_of_variant(value).rlike(f"^({TYPES[rule['type']]})$") | F.coalesce(F.try_variant_get(arguments, f"$['{key}']", "string").startswith("$call:"), F.lit(False))
            if rule["type"] == "integer":
                number = F.try_variant_get(arguments, f"$['{key}']", "double")
                fits &= number.isNull() | (number == F.floor(number))
            errors = errors.when(own & F.array_contains(keys, key) & ~F.coalesce(fits, F.lit(False)), f"{key} is no {rule['type']}")
        if not schema.get("additionalProperties", True):
            errors = errors.when(own & (F.size(F.array_except(keys, F.array(*map(F.lit, sorted(properties))).cast("array<string>"))) > 0), "unknown argument")
    return errors


def call_steps(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and ``step`` of each call: 0 if it uses no other call,
    else one more than the last call it uses.  Calls in or behind a circle have none.

    A call waits for others and has a ``least`` step that is already certain.  In
    each round, those it waits for either are settled, or wait for one call alone,
    in whose place that one comes.  So a chain halves in every round, and the
    rounds grow with the logarithm of its length.
    """
    spark, folder = calls.sparkSession, work_dir(calls.sparkSession, "call-steps")
    names, key = calls.select("conv_id", "call_id"), ["conv_id", "call_id"]
    uses = calls.select(*key, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1))).alias("used"))
    uses = uses.join(names.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi")
    waits = uses.groupBy(*key).agg(F.collect_list(F.struct("used", F.lit(1).cast("long").alias("more"))).alias("waits"))
    nothing = F.expr("cast(array() as array<struct<used: string, more: bigint>>)")
    names.join(waits, key, "left").select(*key, F.lit(0).cast("long").alias("least"), F.coalesce("waits", nothing).alias("waits"), F.lit(False).alias("circular")).write.parquet(f"{folder}/0")
    state, done = spark.read.parquet(f"{folder}/0"), 0
    total = state.count()
    while True:
        open_calls = state.where(F.size("waits") > 0)
        if open_calls.isEmpty():
            return state.select(*key, F.when(~F.col("circular"), F.col("least")).cast("int").alias("step"))
        used = state.select("conv_id", F.col("call_id").alias("used"), F.col("least").alias("its_least"), F.col("waits").alias("its_waits"), F.col("circular").alias("its_circular"))
        met = open_calls.select(*key, "least", F.explode("waits").alias("wait")).select(*key, "least", "wait.*").join(used, ["conv_id", "used"])
        behind = F.get("its_waits", F.lit(0))
        wait = F.when(F.size("its_waits") == 1, F.struct(behind["used"].alias("used"), (F.col("more") + behind["more"]).alias("more"))).when(F.size("its_waits") > 1, F.struct("used", "more"))
        moved = F.size("its_waits") < 2
        # No way is longer than there are calls, unless it runs in a circle.
        round_ = met.withColumn("wait", wait).groupBy(*key).agg(
            F.max(F.greatest("least", F.when(moved, F.col("more") + F.col("its_least")))).alias("least"), F.collect_set("wait").alias("waits"),
            F.bool_or(F.col("its_circular") | F.coalesce(F.col("wait.more") > total, F.lit(False))).alias("circular"), F.bool_or(moved).alias("moved"))
        longest = F.transform(F.array_distinct("waits.used"), lambda name: F.struct(
            name.alias("used"), F.array_max(F.transform(F.filter("waits", lambda w: w["used"] == name), lambda w: w["more"])).alias("more")))
        done += 1
        round_.withColumn("waits", F.when(F.col("circular"), nothing).otherwise(longest)).write.parquet(f"{folder}/{done}-open")
        after = spark.read.parquet(f"{folder}/{done}-open")
        if after.where("moved").isEmpty():  # each waits for two or more that wait: circles only
            after = after.withColumn("waits", nothing).withColumn("circular", F.lit(True))
        state.where(F.size("waits") == 0).unionByName(after.drop("moved")).write.parquet(f"{folder}/{done}")
        state = spark.read.parquet(f"{folder}/{done}")


def format_tool_calls(events: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, linked to its result and written as canonical JSON.

    ``events`` has the columns conv_id, turn, role, text, call_id, tool and
    arguments (JSON text); a call has a tool, a result has the role ``tool``.
    Both meet by conv_id and call_id.  Of repeated ids the first turn counts.
    Rows without conv_id or call_id are left out.

    Order by conv_id, step, turn and call_id: each call then comes after those
    whose results it uses.  ``outcome`` is "ok", "unanswered", "circular" or what
    is wrong with the arguments.  ``message`` has sorted keys and no spaces, and
    whole numbers below ten million have no point, however they were written.
    """
    by_call = events.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id")
    first = lambda when: F.min(F.when(when, F.struct("turn", F.coalesce("tool", F.lit("")).alias("tool"), "arguments", "text")))
    linked = by_call.agg(first(F.col("tool").isNotNull() & ~F.col("role").eqNullSafe("tool")).alias("call"))
    calls = linked.where("call is not null").select("conv_id", "call_id", "call.turn", "call.tool", "call.arguments")
    results = events.where((F.col("role") == "tool") & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()).groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "text")).alias("result"))
    parsed = F.try_parse_json("arguments")
    rows = calls.join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "left").join(call_steps(calls), ["conv_id", "call_id"]).withColumn("parsed", parsed)
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("result.text").alias("result")))
    wrong = argument_error(F.col("tool"), F.col("parsed"), schemas)
    return rows.select(
        "conv_id", "step", "turn", "call_id", "tool",
        F.coalesce(wrong, F.when(F.col("step").isNull(), "circular").when(F.col("result").isNull(), "unanswered"), F.lit("ok")).alias("outcome"), F.regexp_replace(message, POINT_ZERO, "$1$2").alias("message"))
