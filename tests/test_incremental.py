import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_PAYLOADS, topic
from shopstream.operators import sessions as S
from shopstream.operators import staging
from shopstream.plans import incremental
from shopstream.sources.tables import files_below


def facts_of(spark, msgs):
    return S.session_facts(staging.stage_events(staging.parse_raw_messages(msgs)))


def test_merge_equals_rebuild_and_repeats_are_no_ops(spark, scratch):
    msgs = topic(spark, GOLDEN_PAYLOADS)
    old = msgs.where(F.col("msg_offset") % 2 == 0)
    new = msgs.where(F.col("msg_offset") % 2 == 1)
    table = incremental.SessionFactTable(spark, f"{scratch}/facts")
    table.initialise(old)
    merged = table.merge(new, "b1")
    expected = sorted(map(str, facts_of(spark, msgs).collect()))
    assert sorted(map(str, merged.collect())) == expected
    again = table.merge(new, "b1")
    assert sorted(map(str, again.collect())) == expected


def test_merge_rewrites_only_touched_partitions(spark, scratch):
    day1 = topic(spark, GOLDEN_PAYLOADS[:7], arrival=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    day2 = topic(spark, GOLDEN_PAYLOADS[7:12], start_offset=7,
                 arrival=dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc))
    late = topic(spark, GOLDEN_PAYLOADS[12:], start_offset=12,
                 arrival=dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc))
    table = incremental.SessionFactTable(spark, f"{scratch}/facts")
    table.initialise(day1)
    table.merge(day2, "day2")
    stamp = {p: os.path.getmtime(p.replace("file:", "")) for (p,) in files_below(spark, f"{scratch}/facts/data").collect()}
    table.merge(late, "late")
    after = {p: os.path.getmtime(p.replace("file:", "")) for (p,) in files_below(spark, f"{scratch}/facts/data").collect()}
    untouched = [p for p in stamp if "arrival_date=2024-01-01" in p]
    assert untouched and all(after.get(p) == stamp[p] for p in untouched)
    all_msgs = day1.unionByName(day2).unionByName(late)
    assert sorted(map(str, table.read().collect())) == sorted(map(str, facts_of(spark, all_msgs).collect()))


@pytest.mark.parametrize("step", ["_stage_partitions", "_finish_staged"])
def test_interrupted_merge_loses_no_batch(spark, scratch, monkeypatch, step):
    """A merge stops before or after its partitions are staged, another batch is merged, the first is tried again."""
    msgs = topic(spark, GOLDEN_PAYLOADS)
    first, second, third = (msgs.where(F.col("msg_offset") % 3 == i) for i in range(3))
    table = incremental.SessionFactTable(spark, f"{scratch}/facts")
    table.initialise(first)
    calls = []

    def stop(*args):
        calls.append(args)
        if step == "_stage_partitions" or len(calls) == 2:
            raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(table, step, stop)
        with pytest.raises(InterruptedError):
            table.merge(second, "b2")
    table.merge(third, "b3")
    finished = table.merge(second, "b2")
    assert sorted(map(str, finished.collect())) == sorted(map(str, facts_of(spark, msgs).collect()))


def test_file_load_numbers_lines_and_skips_loaded_files(spark, scratch):
    src = f"{scratch}/export"
    lines = GOLDEN_PAYLOADS + ["not json", ""]
    spark.createDataFrame([(p,) for p in lines], "value string").coalesce(1).write.text(f"{src}/p=0")
    spark.createDataFrame([("[1]",)], "value string").coalesce(1).write.text(f"{src}/p=1")
    first = incremental.load_event_files(spark, src, f"{scratch}/raw")
    assert first.count() == len(lines) + 1
    by_file = first.where(F.col("source_file").startswith("p=0/")).orderBy("line_no").collect()
    assert [r.line_no for r in by_file] == list(range(1, len(lines) + 1))
    assert by_file[15].corrupt_payload == "not json" and by_file[16].corrupt_payload == ""
    assert by_file[0].event_data is not None
    assert incremental.load_event_files(spark, src, f"{scratch}/raw").count() == len(lines) + 1


def test_a_file_load_that_stopped_is_repeated_whole(spark, scratch, monkeypatch):
    src, raw = f"{scratch}/export", f"{scratch}/raw"
    spark.createDataFrame([("[1]",), ("[2]",)], "value string").coalesce(1).write.text(f"{src}/p=0")
    incremental.load_event_files(spark, src, raw)
    spark.createDataFrame([("[3]",), ("[4]",)], "value string").coalesce(1).write.text(f"{src}/p=1")

    def stop(*_args, **_kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        # the lines are written, but their files are not recorded
        patch.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.load_event_files(spark, src, raw)
    for _ in range(2):
        rows = incremental.load_event_files(spark, src, raw)
        lines = rows.select(F.substring("source_file", 1, 3), "line_no", F.to_json("event_data")).collect()
        assert sorted(map(tuple, lines)) == [("p=0", 1, "[1]"), ("p=0", 2, "[2]"), ("p=1", 1, "[3]"), ("p=1", 2, "[4]")]
