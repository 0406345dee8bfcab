"""The log reports against the same reports in DuckDB SQL, over the same Parquet files."""

import math
import os

import duckdb
import pytest

from shopstream.operators import anomalies as N
from shopstream.operators import intents as I
from shopstream.operators import quality as Q
from shopstream.plans import batch

CASES = [
    ("anomaly_summary", N.ANOMALY_SUMMARY_SQL, batch.anomaly_summary),
    ("anomaly_feed", N.ANOMALY_FEED_SQL, batch.anomaly_feed),
    ("dedupe_anomaly_log", N.DEDUPE_ANOMALY_LOG_SQL, batch.dedupe_anomaly_log),
    ("latest_intent_per_session", I.LATEST_INTENT_PER_SESSION_SQL, batch.latest_intent_per_session),
    ("check_unclassified", Q.CHECK_UNCLASSIFIED_SQL, batch.check_unclassified),
]


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, name) for name in ("odd", "sf0.01") if os.path.isdir(os.path.join(root, name))]


def normal(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if hasattr(value, "tzinfo") and value is not None and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("name, sql, query", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, name, sql, query):
    for folder in folders():
        con = duckdb.connect()
        for table in ("session_intent", "session_anomalies"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        expected = sorted((tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)
        got = sorted((tuple(normal(v) for v in row) for row in query(spark, folder).collect()), key=repr)
        assert got == expected, (name, folder)
