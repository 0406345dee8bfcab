"""Small invented inputs shared by the tests.

The clickstream below is made up for the tests: short ids, one day of
events, and one message of each kind of dirt the operators must handle.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shopstream import schemas

ABSENT = object()


def event(event_id, user_id, session_id, event_type, product_name, price, time, product_id="P1"):
    doc = {"event_id": event_id, "user_id": user_id}
    if session_id is not ABSENT:
        doc["session_id"] = session_id
    if event_type is not ABSENT:
        doc["event_type"] = event_type
    doc.update({"product_id": product_id, "product_name": product_name, "price": price,
                "timestamp": time})
    return json.dumps(doc)


# Fourteen clickstream messages and one connectivity check message.
GOLDEN_PAYLOADS = [
    event("e01", "u1", "s1", "view", "Backpack", 39.99, "2024-01-01T10:00:00.100000"),
    event("e02", "u1", "s1", "add_to_cart", "Backpack", 39.99, "2024-01-01T10:00:01.200000"),
    event("e03", "u1", "s1", "purchase", "Yoga Mat", 25.00, "2024-01-01T10:00:02.900000"),
    event("e04", "u1", "s2", "view", "Yoga Mat", 25.00, "2024-01-01T11:00:00.900000"),
    event("e05", "u1", "s2", "add_to_cart", "Yoga Mat", 25.00, "2024-01-01T11:00:02"),
    event("e06", "u1", "s2", "purchase", "Coffee Maker", 45.00, "2024-01-01T11:00:03.100000"),
    event("e07", "u1", "s3", "purchase", "Backpack", 39.99, "2024-01-01T12:00:00"),
    event("e07", "u1", "s3", "purchase", "Backpack", 39.99, "2024-01-01T12:00:00"),
    event("e08", "u2", "s4", "view", "Yoga Mat", 25.00, "2024-01-01T13:00:00"),
    event("e09", "u2", "s4", "view", "Backpack", 39.99, "2024-01-01T13:00:05"),
    event("e10", "u2", "s5", "view", "Yoga Mat", 25.00, "2024-01-01T14:00:00"),
    event("e11", "u2", "s5", "add_to_cart", "Yoga Mat", 25.00, "2024-01-01T14:00:02"),
    event("e12", "u3", ABSENT, "view", "Coffee Maker", 45.00, "2024-01-01T15:00:00"),
    event("e13", "u4", "s6", None, "Backpack", 39.99, "2024-01-01T16:00:00"),
    json.dumps({"test": "hello kafka"}),
]

BASE_TIME = dt.datetime(2024, 1, 1, 9, 0, 0, tzinfo=dt.timezone.utc)


def topic(spark: SparkSession, payloads, partition: int = 0, start_offset: int = 0,
          arrival: dt.datetime = BASE_TIME) -> DataFrame:
    """Topic messages with consecutive offsets, arriving one second apart."""
    rows = [(partition, start_offset + i, arrival + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def staged_rows(spark: SparkSession, rows) -> DataFrame:
    """A staged event table from tuples in staged column order (loaded_at may be omitted)."""
    full = [tuple(r) + (None,) * (9 - len(r)) for r in rows]
    return spark.createDataFrame(full, schemas.STG_EVENTS)


def facts_rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.FCT_SESSIONS)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
