"""Edge cases of the column parsers, on literal values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from feedlens.functions import parse as P


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_lists_drop_empty_items_and_keep_repeats(spark):
    assert one(spark, P.split_list, "A;B;") == ["A", "B"]
    assert one(spark, P.split_list, "A;A") == ["A", "A"]
    assert one(spark, P.split_list, "A;;B;") == ["A", "B"]
    assert one(spark, P.split_list, "") == []
    assert one(spark, P.split_list, None) == []
    assert one(spark, P.split_list, ";") == []
    assert one(spark, P.split_list, "acme;") == ["acme"]


def test_locations_keep_positions(spark):
    full = one(spark, P.parse_locations, "4#Lyon#FR#FRB9#45.75#4.85#-1448468")[0]
    assert (full.Type, full.FullName, full.CountryCode, full.ADM1Code) == (4, "Lyon", "FR", "FRB9")
    assert (full.Latitude, full.Longitude, full.FeatureID) == (45.75, 4.85, "-1448468")
    short = one(spark, P.parse_locations, "1#France")[0]
    assert (short.Type, short.FullName, short.CountryCode, short.Latitude) == (1, "France", None, None)
    gap = one(spark, P.parse_locations, "1#France#FR##46#2#")[0]
    assert (gap.ADM1Code, gap.Latitude, gap.Longitude, gap.FeatureID) == (None, 46.0, 2.0, None)
    bad = one(spark, P.parse_locations, "x#France")[0]
    assert (bad.Type, bad.FullName) == (None, "France")


def test_counts_drop_trailing_empty_item(spark):
    counts = one(spark, P.parse_counts, "ARREST#12##1#France#FR#FR#46#2#FR;")
    assert len(counts) == 1
    c = counts[0]
    assert (c.CountType, c.Count, c.ObjectType, c.LocationType) == ("ARREST", 12, None, 1)
    assert (c.LocationLatitude, c.LocationLongitude, c.LocationFeatureID) == (46.0, 2.0, "FR")


def test_tone_needs_seven_numbers(spark):
    tone = one(spark, P.parse_tone, "-1.5,2,3.5,5.5,20,0.5,300")
    assert tuple(tone) == (-1.5, 2.0, 3.5, 5.5, 20.0, 0.5, 300)
    assert all(v is None for v in one(spark, P.parse_tone, "-1.5,2,3.5"))
    assert all(v is None for v in one(spark, P.parse_tone, None))


def test_compact_timestamps_are_utc_and_strict(spark):
    assert one(spark, P.compact_timestamp, "20200524001500") == dt.datetime(2020, 5, 24, 0, 15)
    for bad in ["0", "202005240015", "20200230001500", "20200524001560", "2020052400150x", None]:
        assert one(spark, P.compact_timestamp, bad) is None


def test_coordinates_lose_stray_hashes(spark):
    assert one(spark, P.clean_coordinate, "#45.5") == 45.5
    assert one(spark, P.clean_coordinate, "45.5#") == 45.5
    assert one(spark, P.clean_coordinate, "#") is None
    assert one(spark, P.clean_coordinate, "") is None


def test_flags_and_numbers(spark):
    assert one(spark, P.to_flag, "1") is True
    assert one(spark, P.to_flag, "0") is False
    assert one(spark, P.to_flag, "yes") is None
    assert one(spark, P.to_int, "") is None
    assert one(spark, P.to_int, "x") is None
    assert one(spark, P.to_double, "2.5") == 2.5
    assert one(spark, P.is_integer_text, "123") is True
    assert one(spark, P.is_integer_text, "12a") is False
    assert one(spark, P.is_integer_text, "99999999999999999999") is False
    assert math.isclose(one(spark, P.to_double, "1e3"), 1000.0)


def test_utc_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("20240304001500",)], "v string")
        text = df.select(P.utc_text(P.compact_timestamp("v"), "yyyyMMddHHmmss")).first()[0]
        assert text == "20240304001500"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_iso_timestamps_read_back(spark):
    got = one(spark, P.iso_timestamp, "2024-03-04T00:15:00.000000Z")
    assert got == dt.datetime(2024, 3, 4, 0, 15)


def test_utc_fields_across_a_daylight_saving_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("20240310021500",), ("20240310070000",), ("20240304000000",)]
        df = spark.createDataFrame(rows, "v string").select(
            "v", P.compact_timestamp("v").alias("t"))
        got = df.select("v", P.utc_text("t", "yyyyMMddHHmmss").alias("s"),
                        P.utc_text("t", "yyyy-MM-dd'h'HH'm'mm").alias("label"),
                        P.utc_date("t").cast("string").alias("d")).collect()
        for r in got:
            assert r.s == r.v
            assert r.label == f"{r.v[:4]}-{r.v[4:6]}-{r.v[6:8]}h{r.v[8:10]}m{r.v[10:12]}"
            assert r.d == f"{r.v[:4]}-{r.v[4:6]}-{r.v[6:8]}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
