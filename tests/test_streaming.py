import datetime as dt

import pytest

from pyspark.sql import functions as F

from fixtures import GOLDEN_PAYLOADS, topic
from shopstream.operators import reports as R
from shopstream.operators import sessions as S
from shopstream.operators import staging
from shopstream.sources.tables import read_table
from shopstream.sources.topic import read_event_stream
from shopstream.streaming import live


def write_parts(spark, folder, payload_groups):
    """Topic messages split over several files, written in the given order."""
    offset = 0
    for i, group in enumerate(payload_groups):
        arrival = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i)
        topic(spark, group, start_offset=offset, arrival=arrival).coalesce(1).write.mode("append").parquet(folder)
        offset += len(group)


def batch_facts(spark, payloads):
    return S.session_facts(staging.stage_events(staging.parse_raw_messages(topic(spark, payloads))))


def rows(df):
    return sorted(map(str, df.collect()))


def test_live_sessions_equal_batch_across_batches_and_restart(spark, scratch):
    src = f"{scratch}/topic"
    parts = [GOLDEN_PAYLOADS[10:], GOLDEN_PAYLOADS[5:10], GOLDEN_PAYLOADS[:5]]
    write_parts(spark, src, parts[:2])
    table = live.LiveSessions(spark, f"{scratch}/sessions")
    table.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    write_parts(spark, src, [])
    topic(spark, parts[2], start_offset=100).coalesce(1).write.mode("append").parquet(src)
    table = live.LiveSessions(spark, f"{scratch}/sessions")
    table.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    assert rows(table.current()) == rows(batch_facts(spark, GOLDEN_PAYLOADS))
    flags = sorted(r.session_id for r in table.fast_purchase_flags().collect())
    assert flags == ["s1", "s3"]


def test_compacted_sessions_stay_equal_to_batch(spark, scratch):
    src = f"{scratch}/topic"
    write_parts(spark, src, [GOLDEN_PAYLOADS[:6], GOLDEN_PAYLOADS[6:11]])
    table = live.LiveSessions(spark, f"{scratch}/sessions")
    table.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    table.compact()
    topic(spark, GOLDEN_PAYLOADS[11:], start_offset=50).coalesce(1).write.mode("append").parquet(src)
    table.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    assert rows(table.current()) == rows(batch_facts(spark, GOLDEN_PAYLOADS))
    table.compact()
    assert rows(table.current()) == rows(batch_facts(spark, GOLDEN_PAYLOADS))


def test_live_kpi_equals_batch_across_batches_and_restart(spark, scratch):
    src = f"{scratch}/topic"
    write_parts(spark, src, [GOLDEN_PAYLOADS[10:], GOLDEN_PAYLOADS[5:10]])
    figures = live.LiveKpi(spark, f"{scratch}/kpi")
    assert tuple(figures.kpi().first()) == (0, 0, 0, 0, 0.0, 0.0)
    figures.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    topic(spark, GOLDEN_PAYLOADS[:5], start_offset=100).coalesce(1).write.mode("append").parquet(src)
    figures = live.LiveKpi(spark, f"{scratch}/kpi")
    figures.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    got = figures.kpi().first()
    expected = R.kpi_summary(batch_facts(spark, GOLDEN_PAYLOADS)).first()
    assert tuple(got)[:4] == tuple(expected)[:4] and got.cart_to_purchase_pct == expected.cart_to_purchase_pct
    assert abs(got.total_revenue - expected.total_revenue) < 1e-9


def test_late_event_clears_a_fast_purchase_flag(spark, scratch):
    from fixtures import event
    src = f"{scratch}/topic"
    first = [event("a", "u", "s", "view", "X", 1.0, "2024-01-01T10:00:00"),
             event("b", "u", "s", "purchase", "X", 1.0, "2024-01-01T10:00:01")]
    late = [event("c", "u", "s", "view", "X", 1.0, "2024-01-01T09:00:00")]
    write_parts(spark, src, [first, late])
    table = live.LiveSessions(spark, f"{scratch}/sessions")
    table.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    assert table.fast_purchase_flags().count() == 0
    changes = table.flag_changes().orderBy("batch_id").collect()
    assert [r.active for r in changes] == [True, False]


def test_ingest_and_stage_resume_without_repeats(spark, scratch):
    src = f"{scratch}/topic"
    write_parts(spark, src, [GOLDEN_PAYLOADS[:7]])
    live.ingest_raw_events(spark, live.topic_stream(spark, src), f"{scratch}/raw", f"{scratch}/ck_raw")
    live.live_stage_events(spark, live.topic_stream(spark, src), f"{scratch}/stg", f"{scratch}/ck_stg")
    topic(spark, GOLDEN_PAYLOADS[7:] + ["not json"], start_offset=7).coalesce(1).write.mode("append").parquet(src)
    live.ingest_raw_events(spark, live.topic_stream(spark, src), f"{scratch}/raw", f"{scratch}/ck_raw")
    live.live_stage_events(spark, live.topic_stream(spark, src), f"{scratch}/stg", f"{scratch}/ck_stg")
    raw = read_table(spark, f"{scratch}/raw")
    assert raw.count() == 16 and raw.select("msg_partition", "msg_offset").distinct().count() == 16
    assert raw.where(F.col("corrupt_payload") == "not json").count() == 1
    assert read_table(spark, f"{scratch}/stg").count() == 14


def test_quality_counters_over_the_stream(spark, scratch):
    src = f"{scratch}/topic"
    write_parts(spark, src, [GOLDEN_PAYLOADS[:8], GOLDEN_PAYLOADS[8:] + ["not json"]])
    counters = live.LiveQualityCounters(spark, f"{scratch}/q")
    counters.start(live.topic_stream(spark, src, max_files_per_trigger=1), f"{scratch}/ck")
    row = counters.counters().first()
    assert tuple(row) == (16, 1, 3, 2, 14)


def test_event_stream_reader_dispatches_by_format(spark, scratch):
    src = f"{scratch}/topic"
    write_parts(spark, src, [GOLDEN_PAYLOADS])
    stream = read_event_stream(spark, "parquet", path=src)
    assert stream.isStreaming and stream.columns == ["msg_partition", "msg_offset", "msg_ts", "payload"]
    with pytest.raises(ValueError):
        read_event_stream(spark, "socket")


def test_quality_counters_survive_a_restart(spark, scratch):
    src = f"{scratch}/topic"
    write_parts(spark, src, [GOLDEN_PAYLOADS[:8]])
    counters = live.LiveQualityCounters(spark, f"{scratch}/q")
    counters.start(live.topic_stream(spark, src), f"{scratch}/ck")
    first = counters.counters().first()
    assert (first.messages, first.duplicate_ids) == (8, 1)
    topic(spark, GOLDEN_PAYLOADS[8:] + ["not json"], start_offset=8).coalesce(1).write.mode("append").parquet(src)
    counters = live.LiveQualityCounters(spark, f"{scratch}/q")
    counters.start(live.topic_stream(spark, src), f"{scratch}/ck")
    assert tuple(counters.counters().first()) == (16, 1, 3, 2, 14)
