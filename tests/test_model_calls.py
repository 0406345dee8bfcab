from pyspark.sql import functions as F
from shopstream.functions.json import price_field, timestamp_field


def test_values_ending_in_a_newline_are_null(spark):
    doc = F.parse_json(F.lit('{"price": "1.5\\n", "timestamp": "2025-03-02T07:28:34\\n"}'))
    assert tuple(spark.range(1).select(price_field(doc), timestamp_field(doc)).first()) == (None, None)
