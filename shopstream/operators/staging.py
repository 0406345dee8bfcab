"""From delivered messages to typed events.

``parse_raw_messages`` turns each message into a raw event (a JSON document
or the corrupt text), ``flatten_events`` types the eight payload fields,
``stage_events`` keeps the messages that carry an ``event_type`` key, and
``quarantine_corrupt_messages`` accounts for the rest.  All of it is
row-local: no shuffle, so it runs at scan speed and splits with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions import json as J
from shopstream.functions.rows import select_where
from shopstream.functions.timeutil import naive_utc
from shopstream.session import configure

_TEXT_FIELDS = ("event_id", "user_id", "session_id", "event_type", "product_id", "product_name")
STAGED_COLUMNS = [f.name for f in schemas.STG_EVENTS.fields]
EVENT_FIELDS = (*_TEXT_FIELDS, "price", "event_timestamp")


def parse_raw_messages(messages: DataFrame, loaded_at=None) -> DataFrame:
    """One raw event per message: ``msg_partition, msg_offset, event_data, corrupt_payload, loaded_at``.

    ``event_data`` is the payload's document when the payload is exactly one
    JSON value, else NULL and the text goes to ``corrupt_payload``.
    ``loaded_at`` defaults to the broker time as naive UTC; a stream sink can
    pass the write time instead.
    """
    configure(messages.sparkSession)
    doc = J.strict_json(F.col("payload"))
    stamp = loaded_at if loaded_at is not None else naive_utc(F.col("msg_ts"))
    return messages.select(
        "msg_partition", "msg_offset",
        doc.alias("event_data"),
        F.when(doc.isNull(), F.col("payload")).alias("corrupt_payload"),
        stamp.alias("loaded_at"),
    )


def event_columns(doc, fields: Sequence[str] = EVENT_FIELDS) -> list[Column]:
    """The named event columns, by default all eight, extracted from a document column."""
    typed = {"price": J.price_field, "event_timestamp": J.timestamp_field}
    return [(typed[name](doc) if name in typed else J.text_field(doc, name)).alias(name) for name in fields]


def flatten_events(raw: DataFrame) -> DataFrame:
    """Typed fields of every raw event, keyed by ``msg_partition, msg_offset``."""
    doc = F.col("event_data")
    return raw.select("msg_partition", "msg_offset", *event_columns(doc), "loaded_at")


def stage_events(raw: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Typed events of the documents that hold an ``event_type`` key (NULL value included).

    Nothing is deduplicated.  With ``keep_keys`` the message keys stay in front
    for joins back to the topic.
    """
    doc = F.col("event_data")
    keys = [F.col("msg_partition"), F.col("msg_offset")] if keep_keys else []
    return select_where(raw, stageable(doc), [*keys, *event_columns(doc), F.col("loaded_at")])


def stageable(doc) -> Column:
    """True for documents that staging keeps: JSON objects holding an ``event_type`` key."""
    return F.coalesce(J.is_object(doc) & J.has_key(doc, "event_type"), F.lit(False))


def stage_messages(messages: DataFrame, keep: Sequence[str] = schemas.TOPIC_MESSAGES.names,
                   fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Staged events of topic messages with the message's own columns kept alongside.

    Columns: those of ``keep``, the event ``fields`` and ``loaded_at``.  Used where
    a report needs arrival times or the original text next to the typed
    fields, without a join back to the topic, and where it needs only a few
    fields: Spark can't prune the ones that a report leaves unused.
    """
    configure(messages.sparkSession)
    doc = J.strict_json(F.col("payload"))
    with_doc = messages.select(*{**dict.fromkeys(keep), "msg_ts": None}, doc.alias("event_data"))
    return select_where(with_doc, stageable(F.col("event_data")),
                        [*map(F.col, keep), *event_columns(F.col("event_data"), fields),
                         naive_utc(F.col("msg_ts")).alias("loaded_at")])


def quarantine_corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages that staging leaves out, with ``reason`` not_json, not_object or no_event_type."""
    configure(messages.sparkSession)
    doc = J.strict_json(F.col("payload"))
    with_doc = messages.select("msg_partition", "msg_offset", "msg_ts", "payload", doc.alias("doc"))
    reason = (F.when(F.col("doc").isNull(), "not_json")
              .when(~J.is_object(F.col("doc")), "not_object")
              .when(~J.has_key(F.col("doc"), "event_type"), "no_event_type"))
    cols = [F.col(c) for c in ("msg_partition", "msg_offset", "msg_ts", "payload")]
    return select_where(with_doc, ~stageable(F.col("doc")), [*cols, reason.alias("reason")])


def encode_events(events: DataFrame) -> DataFrame:
    """Staged events as JSON messages (``value``) for replay to the topic or to files.

    Every one of the eight keys is written, NULL as JSON null; the timestamp is
    ``YYYY-MM-DDTHH:MM:SS.ffffff`` with the fraction left out when it is zero.
    """
    # A TIMESTAMP_NTZ cast to text is zone-free ("2025-03-02 07:28:34.1");
    # date_format would read it through the session time zone.
    text = F.col("event_timestamp").cast("string")
    whole = F.regexp_replace(F.substring(text, 1, 19), " ", "T")
    frac = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    ts_text = F.when(text.isNotNull(),
                     F.when(frac == "", whole).otherwise(F.concat(whole, F.lit("."), F.rpad(frac, 6, "0"))))
    # to_json leaves out NULL fields, so each value is encoded on its own and
    # the object is assembled as text with every key present.
    parts = [_json_pair(name, F.col(name)) for name in _TEXT_FIELDS]
    parts.append(_json_pair("price", F.col("price")))
    parts.append(_json_pair("timestamp", ts_text))
    body = F.concat_ws(", ", *parts)
    return events.select(F.concat(F.lit("{"), body, F.lit("}")).alias("value"))


def _json_pair(key: str, value):
    # to_json(array(x)) renders x as one JSON value, NULL as null; the
    # brackets around it are then cut off.
    rendered = F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)
    return F.concat(F.lit(f'"{key}": '), rendered)
