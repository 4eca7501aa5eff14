"""Column helpers: conversions, LIKE without escape, envelopes."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfold.functions.convert import convert_to
from eventfold.functions.envelope import has_fields, object_from_fields
from eventfold.functions.patterns import relation_schema, sql_like


def test_text_to_int_reads_decimal_numbers(spark):
    rows = [("1080",), ("1080.0",), ("1080 ",), ("n/a",), ("",), ("-1",), ("2.5",), ("-2.5",), (None,)]
    df = spark.createDataFrame(rows, "x string")
    got = [r.v for r in df.select(convert_to(F.col("x"), T.StringType(), "int").alias("v")).collect()]
    assert got == [1080, 1080, 1080, None, None, -1, 3, -3, None]


def test_text_to_timestamp_needs_iso_with_zone(spark):
    rows = [("2024-01-02T19:56:39.434242Z",), ("0",), ("",), ("2024-13-45T99:00:00Z",),
            ("not-a-date",), ("2024",), ("2024-01-02 10:00:00+01:00",)]
    df = spark.createDataFrame(rows, "x string")
    got = [r.v for r in df.select(convert_to(F.col("x"), T.StringType(), "timestamp").cast("string")
                                  .alias("v")).collect()]
    assert got[0] == "2024-01-02 19:56:39.434242"
    assert got[1:6] == [None] * 5
    assert got[6] == "2024-01-02 09:00:00"


def test_like_treats_backslash_literally(spark):
    rows = [("android.app_error", "android.app\\_error", False),
            ("android.app\\_error", "android.app\\_error", True),
            ("web.cta_click", "web.%click", True),
            ("web.cta_click", "web.cta_clic_", True),
            ("web.cta_click", "WEB.%", False)]
    df = spark.createDataFrame(rows, "s string, p string, want boolean")
    for r in df.select(sql_like(F.col("s"), F.col("p")).alias("got"), "want").collect():
        assert r.got == r.want


def test_relation_schema(spark):
    df = spark.createDataFrame([("web.cta_click",), ("server.identifies",), ("plain",)], "r string")
    assert [r.s for r in df.select(relation_schema(F.col("r")).alias("s")).collect()] == ["web", "server", "plain"]


def test_object_omits_null_fields_and_keeps_types(spark):
    df = spark.createDataFrame([("iOS", None, 431), (None, None, None)], "a string, b string, n int")
    obj = object_from_fields({"osType": F.col("a").cast("variant"), "osVersion": F.col("b").cast("variant"),
                              "build": F.col("n").cast("variant")})
    rows = df.select(F.to_json(obj).alias("j"), has_fields(obj).alias("h")).collect()
    assert rows[0].j == '{"build":431,"osType":"iOS"}' and rows[0].h
    assert rows[1].j == "{}" and not rows[1].h


def test_payload_shape_of_odd_payloads(spark):
    from eventfold.operators.reports import payload_shape

    # Made-up payload texts covering each shape, including null items and empty containers.
    rows = [('[{"a": 1}, {"b": "x"}]', "array of objects"), ('[{}]', "array of objects"),
            ('[null, {"a": 1}]', "array of objects"), ('[{"a": 1}, 3]', "array"), ('[]', "array"),
            ('[null]', "array"), ('{"a": [1]}', "object"), ('"text"', "scalar"), ('7', "scalar"),
            ('null', "null")]
    df = spark.createDataFrame(rows, "t string, want string")
    got = df.select(payload_shape(F.parse_json("t")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]
