import pytest
from pyspark.sql import functions as F

from shopstream.functions import json as J
from shopstream.session import configure


def parse(spark, texts):
    configure(spark)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    doc = J.strict_json(F.col("t"))
    return [(r.j, r.missing) for r in df.select(F.to_json(doc).alias("j"), doc.isNull().alias("missing")).collect()]


def test_documents_must_be_exactly_one_json_value(spark):
    # made-up payloads, several of them deliberately broken
    texts = ['{"a": 1}', '  {"a": 1}\n', '{"a": 1} trailing', '{"a": 1}]', '{"a": 1}, 0]', '[1, 2]', 'null',
             '"text"', '7', '', None, 'not json', '{"a": NaN}', "{'a': 1}", '{"a": 01}', '{"a": 1,}',
             '{"a": 1', '[{"a": 1}]]', '{"a": "]"}']
    got = parse(spark, texts)
    docs = [j for j, missing in got]
    assert docs[0] == '{"a":1}' and docs[1] == '{"a":1}'
    for i in (2, 3, 4, 9, 10, 11, 12, 13, 14, 15, 16, 17):
        assert got[i][1], texts[i]
    assert docs[5] == "[1,2]"
    assert docs[6] == "null" and not got[6][1]
    assert docs[7] == '"text"' and docs[8] == "7"
    assert docs[18] == '{"a":"]"}'


def test_repeated_key_keeps_last_value(spark):
    assert parse(spark, ['{"price": 1, "price": 2}'])[0][0] == '{"price":2}'


def test_escaped_surrogate_pairs_decode(spark):
    configure(spark)
    df = spark.createDataFrame([('{"n": "Kettle \\ud83c\\udfa7"}',)], "t string")
    assert df.select(J.text_field(J.strict_json(F.col("t")), "n")).first()[0] == "Kettle \U0001F3A7"


@pytest.mark.parametrize("raw, expected", [
    ('39.99', 39.99), ('"39.99"', 39.99), ('"-5"', -5.0), ('"n/a"', None), ('""', None), ('null', None),
    ('true', None), ('" 39.99"', None), ('"1e5"', None), ('1e2', 100.0), ('12', 12.0), ('[1]', None),
])
def test_price_rules(spark, raw, expected):
    configure(spark)
    df = spark.createDataFrame([('{"price": %s}' % raw,)], "t string")
    assert df.select(J.price_field(J.strict_json(F.col("t")))).first()[0] == expected


@pytest.mark.parametrize("raw, expected", [
    ('"2025-03-02T07:28:34.049141"', "2025-03-02 07:28:34.049141"),
    ('"2025-03-02T07:28:34"', "2025-03-02 07:28:34"),
    ('"2025-03-02T07:28:34.5Z"', "2025-03-02 07:28:34.5"),
    ('"2025-03-02T07:28:34+05:30"', "2025-03-02 07:28:34"),
    ('"2025-03-02 07:28:34"', None), ('"2025-02-30T00:00:00"', None), ('"never"', None),
    ('1741732462523', None), ('""', None), ('"2025-03-02T07:28:34.1234567"', None),
])
def test_timestamp_rules(spark, raw, expected):
    configure(spark)
    df = spark.createDataFrame([('{"timestamp": %s}' % raw,)], "t string")
    got = df.select(J.timestamp_field(J.strict_json(F.col("t"))).cast("string")).first()[0]
    assert got == expected


def test_text_fields_keep_strings_and_render_numbers(spark):
    configure(spark)
    df = spark.createDataFrame([('{"user_id": 12345, "a": " View ", "b": null, "c": true}',)], "t string")
    doc = J.strict_json(F.col("t"))
    row = df.select(J.text_field(doc, "user_id"), J.text_field(doc, "a"), J.text_field(doc, "b"),
                    J.text_field(doc, "c"), J.text_field(doc, "zz"), J.has_key(doc, "b"),
                    J.has_key(doc, "zz")).first()
    assert tuple(row) == ("12345", " View ", None, "true", None, True, False)
