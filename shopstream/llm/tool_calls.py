"""Turn tool calls and their results into ordered, checked lines of canonical JSON.

A call has an id, a tool's name, JSON arguments and, if it uses the result of
another call, that call's id.  Results are joined to calls by id.  A call's
``depth`` is the number of calls it builds on, found by pointer doubling: in
each round every call learns of twice as many, so a chain of n calls takes
log2(n) rounds and no conversation has to fit into one task.  Sorting a
conversation by ``depth`` and id is a topological order.

``status`` says, in this order, what is wrong: ``no id``, ``conflicting call`` (other
calls have the same id), ``conflicting parent`` (the call builds on one of those),
``cycle``, ``missing parent``, ``unknown tool``, ``invalid arguments``, ``conflicting
result`` (the id has several results), ``no result``; or else ``ok``.  A result
without a call is kept as ``orphan result``.  Only rows that are equal in every
column count once.  Calls and results that can't be told apart by id are not
linked: each stays a line of its own.  Arguments must be exactly one JSON object,
of which the last value counts if a key repeats; a line leaves out any others.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.json import is_object, strict_json
from shopstream.llm.tables import written
from shopstream.session import configure

#: Tool name -> its required arguments with their types (string, number or boolean).
Schemas = Mapping[str, Mapping[str, str]]

KEYS = ["conv_id", "call_id"]


def _depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``depth`` and ``end``: null at a first call, else what stopped the walk."""
    walk = written(calls.select(*KEYS, F.col("after").alias("next"), F.when(F.col("after").isNull(), 0).otherwise(1)
                                .cast("long").alias("depth"), F.when(F.col("calls") > 1, "conflicting parent").alias("end")),
                   "tool_calls")
    most = walk.count()
    step = 1
    while step <= 2 * most and not walk.where("next IS NOT NULL").isEmpty():
        ahead = walk.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("_next"),
                            F.col("depth").alias("_depth"), F.col("end").alias("_end"), F.lit(True).alias("_known"))
        moving = F.col("next").isNotNull()
        walk = written(walk.join(ahead, ["conv_id", "next"], "left").select(
            *KEYS, F.when(moving & F.col("_known"), F.col("_next")).alias("next"),
            (F.col("depth") + F.when(moving, F.coalesce("_depth", F.lit(0))).otherwise(0)).alias("depth"),
            F.when(moving & F.col("_known").isNull(), "missing parent").otherwise(F.coalesce("end", "_end"))
            .alias("end")), "tool_calls")
        step *= 2
    return walk.select(*KEYS, F.when(F.col("next").isNull(), F.col("depth")).alias("depth"),
                       F.when(F.col("next").isNotNull(), "cycle").otherwise(F.col("end")).alias("end"))


def _valid(name: Column, document: Column, schemas: Schemas) -> Column:
    """Whether every argument that the tool requires is there with its type; null for an unknown tool."""
    kinds = {"string": "^STRING", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "boolean": "^BOOLEAN"}

    def fits(fields: Mapping[str, str]) -> Column:
        checks = [F.schema_of_variant(F.try_variant_get(document, f"$['{field}']", "variant")).rlike(kinds[kind])
                  for field, kind in fields.items()]
        return F.coalesce(reduce(Column.__and__, checks, is_object(document)), F.lit(False))

    return reduce(lambda case, tool: case.when(name == tool[0], fits(tool[1])), schemas.items(),
                  F.when(F.lit(False), F.lit(None).cast("boolean")))


def _canonical(document: Column) -> Column:
    """A JSON object, which is written with its keys in order and no white space outside strings; else null."""
    return F.when(is_object(document), document)


def _by_id(rows: DataFrame, columns: list[str], number: str) -> tuple[DataFrame, DataFrame]:
    """One row per id, and the different rows that have no id or share one.

    ``number`` is 1 for an id with one row, and 2 for one with several; its ``columns`` are null then.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # hashes skip nulls, so that their places have to count too
    name = F.xxhash64(*(c for column in columns for c in (F.col(column), F.col(column).isNull())))
    ids = written(rows.where(named).groupBy(*KEYS).agg(
        F.min(F.struct(*columns)).alias("row"), F.when(F.min(name) == F.max(name), 1).otherwise(2).alias(number))
        .select(*KEYS, number, *(F.when(F.col(number) == 1, F.col(f"row.{c}")).alias(c) for c in columns)), "tool_calls")
    # written, so that Spark knows how few they are
    shared = written(ids.where(F.col(number) > 1).select(*KEYS), "tool_calls")
    return ids, rows.where(named).join(shared, KEYS, "left_semi").union(rows.where(~named).select(*rows.columns)).distinct()


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """``conv_id``, ``call_id``, ``depth``, ``status`` and ``line``, the call and its result as JSON.

    ``calls`` has conv_id, call_id, name, arguments and after; ``results`` has
    conv_id, call_id and content.
    """
    configure(calls.sparkSession)
    asked = ["name", "arguments", "after"]
    calls, other_calls = _by_id(calls.select(*KEYS, *asked), asked, "calls")
    results, other_results = _by_id(results.select(*KEYS, "content"), ["content"], "results")
    # an id with several calls or results is here for its other side only
    linked = calls.join(_depths(calls), KEYS, "left").join(results, KEYS, "full").where("calls = 1 OR results = 1")
    linked = linked.withColumn("document", strict_json(F.col("arguments")))
    valid = _valid(F.col("name"), F.col("document"), schemas)
    status = (F.when(F.col("calls").isNull(), "orphan result").when(F.col("calls") > 1, "conflicting call")
              .when(F.col("end").isNotNull(), F.col("end"))
              .when(valid.isNull(), "unknown tool").when(~valid, "invalid arguments")
              .when(F.col("results") > 1, "conflicting result").when(F.col("results").isNull(), "no result").otherwise("ok"))
    depth = F.when(F.col("calls") == 1, F.col("depth"))
    lines = linked.select(*KEYS, depth.alias("depth"), status.alias("status"), "name", "arguments", "content")
    for rows, conflict in ((other_calls, "conflicting call"), (other_results, "conflicting result")):
        no_id = F.col("conv_id").isNull() | F.col("call_id").isNull()
        lines = lines.unionByName(rows.drop("after").withColumn("status", F.when(no_id, "no id").otherwise(conflict)),
                                  allowMissingColumns=True)
    lines = lines.withColumn("document", strict_json(F.col("arguments")))
    line = F.to_json(F.struct(_canonical(F.col("document")).alias("arguments"), F.col("call_id").alias("id"),
                              "name", F.col("content").alias("result")))
    return lines.select(*KEYS, "depth", "status", line.alias("line"))
