"""Data-quality checks and profiles of the raw, staged and fact tables.

Each check is one aggregation returning one row ``check_name, status,
details, metric``; the report is their union, so one failing check never
prevents the others from running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.backends import complete
from shopstream.functions import json as J
from shopstream.functions.rows import select_where
from shopstream.functions.text import prompt_with_facts


def _result(df_metric: DataFrame, name: str, fail_when: Column, fail_text: str, pass_text: str) -> DataFrame:
    m = F.col("metric")
    failed = fail_when
    return df_metric.select(
        F.lit(name).alias("check_name"),
        F.when(failed, "FAIL").otherwise("PASS").alias("status"),
        F.when(failed, F.format_string(fail_text, m)).otherwise(F.format_string(pass_text, m)).alias("details"),
        m.cast("bigint").alias("metric"),
    )


def missing_critical_fields(raw: DataFrame) -> Column:
    """True for raw rows without an ``event_type`` or ``session_id`` key (no document counts)."""
    doc = F.col("event_data")
    return ~(J.has_key(doc, "event_type") & J.has_key(doc, "session_id") & F.coalesce(J.is_object(doc), F.lit(False)))


def check_null_fields(raw: DataFrame) -> DataFrame:
    """``Null critical fields``: raw events lacking an event_type or session_id key."""
    counted = raw.agg(F.count_if(missing_critical_fields(raw)).alias("metric"))
    return _result(counted, "Null critical fields", F.col("metric") > 0,
                   "%d raw events missing event_type or session_id", "No missing critical fields found")


def event_id_value(doc: Column) -> Column:
    """The event id as JSON text, so 7 and "7" stay apart; NULL when absent or no document."""
    return F.to_json(F.try_variant_get(doc, "$.event_id", "variant"))


def repeated_event_ids(raw: DataFrame) -> DataFrame:
    """Event id values (as JSON text, absent as NULL) that occur in more than one raw row."""
    return (raw.groupBy(event_id_value(F.col("event_data")).alias("event_id_json"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def check_duplicate_events(raw: DataFrame) -> DataFrame:
    """``Duplicate events``: number of event id values seen more than once (not surplus rows)."""
    counted = repeated_event_ids(raw).agg(F.count(F.lit(1)).alias("metric"))
    return _result(counted, "Duplicate events", F.col("metric") > 0,
                   "%d duplicate event_id(s) found", "No duplicate events found")


def check_negative_duration(sessions: DataFrame) -> DataFrame:
    """``Negative session duration``: fact rows whose duration is below zero."""
    counted = sessions.agg(F.count_if(F.col("session_duration_seconds") < 0).alias("metric"))
    return _result(counted, "Negative session duration", F.col("metric") > 0,
                   "%d sessions with negative duration", "All session durations are valid")


def check_unclassified(intents: DataFrame, tolerance: int = 3) -> DataFrame:
    """``AI classification failures``: log rows labelled exactly ``unclassified``; fails above the tolerance."""
    counted = intents.agg(F.count_if(F.col("intent") == F.lit("unclassified")).alias("metric"))
    return _result(counted, "AI classification failures", F.col("metric") > tolerance,
                   "%d sessions the AI could not classify", "%d unclassified sessions (within normal range)")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once: ``column_name, status, metric``."""
    repeats = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1))
    counted = repeats.agg(F.count(F.lit(1)).alias("metric"))
    return counted.select(F.lit(column).alias("column_name"),
                          F.when(F.col("metric") == 0, "PASS").otherwise("FAIL").alias("status"),
                          F.col("metric").cast("bigint").alias("metric"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL: ``column_name, status, metric``."""
    counted = df.agg(F.count_if(F.col(column).isNull()).alias("metric"))
    return counted.select(F.lit(column).alias("column_name"),
                          F.when(F.col("metric") == 0, "PASS").otherwise("FAIL").alias("status"),
                          F.col("metric").cast("bigint").alias("metric"))


def raw_check_columns(doc: Column) -> list[Column]:
    """Per raw row, what the two raw checks need: the event id value and whether a key is missing."""
    missing = ~(J.has_key(doc, "event_type") & J.has_key(doc, "session_id")
                & F.coalesce(J.is_object(doc), F.lit(False)))
    return [event_id_value(doc).alias("event_id_json"), missing.alias("missing_critical")]


def raw_event_checks(raw: DataFrame) -> DataFrame:
    """``Null critical fields`` and ``Duplicate events`` from one pass over the raw events."""
    return raw_event_checks_from(raw.select(*raw_check_columns(F.col("event_data"))))


def raw_event_checks_from(flags: DataFrame) -> DataFrame:
    """The two raw checks from per-row ``event_id_json`` and ``missing_critical`` columns.

    Rows are grouped by event id value with their count of rows missing a
    critical field; the missing count is the sum over groups and the
    repeated ids are the groups with more than one row.  One scan and one
    shuffle of ids serve both checks, and the single result row is split
    into the two check rows.
    """
    per_id = (flags.groupBy("event_id_json")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.count_if(F.col("missing_critical")).alias("missing")))
    totals = per_id.agg(F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing"),
                        F.count_if(F.col("copies") > 1).alias("repeated"))

    def row(name: str, metric: Column, fail_text: str, pass_text: str) -> Column:
        failed = metric > 0
        return F.struct(F.lit(name).alias("check_name"),
                        F.when(failed, "FAIL").otherwise("PASS").alias("status"),
                        F.when(failed, F.format_string(fail_text, metric)).otherwise(F.lit(pass_text))
                        .alias("details"),
                        metric.cast("bigint").alias("metric"))

    return totals.select(F.inline(F.array(
        row("Null critical fields", F.col("missing"), "%d raw events missing event_type or session_id",
            "No missing critical fields found"),
        row("Duplicate events", F.col("repeated"), "%d duplicate event_id(s) found", "No duplicate events found"),
    )))


def quality_report(raw: DataFrame, sessions: DataFrame, intents: DataFrame,
                   raw_flags: DataFrame | None = None) -> DataFrame:
    """The four checks as one table, every check evaluated.

    ``raw_flags``, when given, holds the per-row columns of
    :func:`raw_check_columns` already computed (for example in a decoded
    message table), and the raw events are not decoded again.
    """
    raw_checks = raw_event_checks_from(raw_flags) if raw_flags is not None else raw_event_checks(raw)
    return (raw_checks
            .unionByName(check_negative_duration(sessions))
            .unionByName(check_unclassified(intents)))


def failure_prompts(report: DataFrame) -> DataFrame:
    """Report rows with ``prompt`` for failed checks (NULL for passing ones)."""
    prompt = prompt_with_facts("This test of our shop data failed. Tell the sales team the likely cause in one plain English sentence.",
                               check_name=F.col("check_name"), details=F.col("details"))
    return report.withColumn("prompt", F.when(F.col("status") == "FAIL", prompt))


def explain_failures(report: DataFrame, backend) -> DataFrame:
    """Report rows with ``ai_explanation``: the backend's reply for FAIL rows, NULL for PASS rows."""
    explained = complete(failure_prompts(report), "prompt", backend, reply_col="ai_explanation")
    return explained.select(*report.columns,
                            F.when(F.col("status") == "FAIL", F.coalesce(F.col("ai_explanation"), F.lit("")))
                            .alias("ai_explanation"))


def field_cast_failures(raw: DataFrame) -> DataFrame:
    """For price and timestamp: staged rows holding a non-null value, and those that did not convert."""
    doc = F.col("event_data")

    def present(key: str) -> Column:
        value = F.try_variant_get(doc, f"$.{key}", "variant")
        return value.isNotNull() & ~F.is_variant_null(value)

    kept = select_where(raw, J.is_object(doc) & J.has_key(doc, "event_type"), [
        present("price").alias("price_present"), J.price_field(doc).isNull().alias("price_failed"),
        present("timestamp").alias("ts_present"), J.timestamp_field(doc).isNull().alias("ts_failed"),
    ])
    counts = kept.agg(
        F.count_if(F.col("price_present")).alias("pp"),
        F.count_if(F.col("price_present") & F.col("price_failed")).alias("pf"),
        F.count_if(F.col("ts_present")).alias("tp"),
        F.count_if(F.col("ts_present") & F.col("ts_failed")).alias("tf"),
    )
    return counts.select(F.inline(F.array(
        F.struct(F.lit("price").alias("field_name"), F.col("pp").alias("present_rows"),
                 F.col("pf").alias("failed_rows")),
        F.struct(F.lit("timestamp").alias("field_name"), F.col("tp").alias("present_rows"),
                 F.col("tf").alias("failed_rows")),
    )))


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Per top-level key of object documents: messages holding it, and how many hold JSON null."""
    doc = F.col("event_data")
    # a document that is not an object casts to a NULL map and yields no entries
    entries = raw.select(F.explode(F.try_variant_get(doc, "$", "map<string,variant>")).alias("key_name", "value"))
    return (entries.groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.is_variant_null(F.col("value"))).alias("null_messages")))


def event_type_counts(raw: DataFrame) -> DataFrame:
    """Messages per raw event type and whether the key exists, over object documents."""
    doc = F.col("event_data")
    objects = select_where(raw, J.is_object(doc), [J.text_field(doc, "event_type").alias("event_type"),
                                                  J.has_key(doc, "event_type").alias("key_present")])
    return objects.groupBy("event_type", "key_present").agg(F.count(F.lit(1)).alias("messages"))


def duplicate_event_report(staged: DataFrame) -> DataFrame:
    """Each event id staged more than once: copies, distinct payload texts, first and last arrival.

    Input: staged events with ``msg_ts`` and ``payload``.  Payloads are folded
    per id first, so only one row per distinct text crosses the second shuffle.
    """
    per_text = (staged.where(F.col("event_id").isNotNull())
                .groupBy("event_id", "payload")
                .agg(F.count(F.lit(1)).alias("n"), F.min("msg_ts").alias("first"),
                     F.max("msg_ts").alias("last")))
    return (per_text.groupBy("event_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_payloads"),
                 F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival"))
            .where(F.col("copies") > 1))


# The classification-failure check written in DuckDB SQL, for the tests.

CHECK_UNCLASSIFIED_SQL = """
SELECT 'AI classification failures' AS check_name,
       CASE WHEN n > 3 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN n > 3 THEN CAST(n AS VARCHAR) || ' sessions the AI could not classify'
            ELSE CAST(n AS VARCHAR) || ' unclassified sessions (within normal range)' END AS details,
       n AS metric
FROM (SELECT count(*) FILTER (WHERE intent = 'unclassified') AS n FROM session_intent)
"""
