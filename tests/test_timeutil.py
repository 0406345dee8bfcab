import datetime as dt

from pyspark.sql import functions as F

from shopstream.functions.timeutil import naive_utc


def test_naive_utc_in_the_repeated_autumn_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    micros = [int(dt.datetime(2025, 11, 2, h, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123_457
              for h in (5, 6, 7)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = spark.createDataFrame([(m,) for m in [*micros, -1, None]], "m long").select(
            naive_utc(F.timestamp_micros("m")).alias("t"))
        got = [r.t for r in times.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [*(dt.datetime(2025, 11, 2, h, 30, 0, 123_457) for h in (5, 6, 7)),
                   dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), None]
