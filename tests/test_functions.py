"""Column functions on hand-made values, including the edge cases of each rule."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.functions import bands
from incident_lakehouse.functions import cleaning as C
from incident_lakehouse.functions.dates import calendar_columns
from incident_lakehouse.functions.encoding import repair_text, repair_text_lossy


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr("v").alias("r")).first().r


@pytest.mark.parametrize("raw, expected", [
    (" a ", "a"), ("", None), ("  ", None), (None, None), (" x\t", "x"), ("　y ", "y"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, raw, C.clean_text) == expected


@pytest.mark.parametrize("raw, expected", [
    (" GOLD ", "Gold"), ("gold-plus", "Gold-Plus"), (" silver", "Silver"), ("a1b c", "A1B C"), ("", None),
])
def test_clean_title(spark, raw, expected):
    assert one(spark, raw, C.clean_title) == expected


@pytest.mark.parametrize("raw, expected", [
    ("a→b", "a -> b"), ("a â†’ b", "a -> b"), ("a->b", "a->b"), ("→", "->"),
    (" lure   →  exfil ", "lure -> exfil"), ("  ", None),
])
def test_normalize_chain(spark, raw, expected):
    assert one(spark, raw, C.normalize_chain) == expected


@pytest.mark.parametrize("raw, expected", [
    ("12.5", decimal.Decimal("12.5")), ("1.2340e+07", decimal.Decimal("12340000")), ("$1,234.00", None),
    ("1,000", None), ("N/A", None), ("abc", None), (" 7 ", decimal.Decimal("7")),
])
def test_parse_decimal(spark, raw, expected):
    assert one(spark, raw, C.parse_decimal) == expected


@pytest.mark.parametrize("raw, expected", [("12", 12), ("-5", -5), ("12.0", None), ("12.5", None), ("~5000", None)])
def test_parse_long(spark, raw, expected):
    assert one(spark, raw, C.parse_long) == expected


def test_parse_double_special_values(spark):
    nan = one(spark, "NaN", C.parse_double)
    assert nan != nan
    assert one(spark, "Infinity", C.parse_double) == float("inf")
    assert one(spark, "1.75", C.parse_double) == 1.75
    assert one(spark, "unknown", C.parse_double) is None


@pytest.mark.parametrize("raw, expected", [
    ("TRUE", True), ("false", False), ("yes", None), ("1", None), ("Y", None),
])
def test_parse_bool(spark, raw, expected):
    assert one(spark, raw, C.parse_bool) == expected


@pytest.mark.parametrize("raw, expected", [
    ("2024-02-25 16:57:51", dt.datetime(2024, 2, 25, 16, 57, 51)),
    ("2019-12-06T01:34:26+02:00", dt.datetime(2019, 12, 5, 23, 34, 26)),
    ("2020-03-11T14:04:45Z", dt.datetime(2020, 3, 11, 14, 4, 45)),
    ("2024-01-05", dt.datetime(2024, 1, 5)),
    ("2019-02-30", None), ("2024", None), ("2024/01/05", None), ("TBD", None), ("0000-00-00 00:00:00", None),
])
def test_parse_timestamp(spark, raw, expected):
    got = one(spark, raw, C.parse_timestamp)
    if got is not None:
        got = got.replace(tzinfo=None)
    assert got == expected


def test_offset_moves_the_utc_date(spark):
    assert one(spark, "2019-12-06T01:00:00+02:00", C.parse_date) == dt.date(2019, 12, 5)


@pytest.mark.parametrize("value, expected", [
    (9_999_999, "< 10M"), (10_000_000, "10M - <100M"), (100_000_000, "100M - <1B"), (1_000_000_000, "1B+"), (None, "Unknown"),
])
def test_revenue_band(spark, value, expected):
    assert one(spark, value, bands.revenue_band, "bigint") == expected


@pytest.mark.parametrize("value, expected", [
    (99, "< 100"), (100, "100 - 999"), (1000, "1,000 - 9,999"), (10000, "10,000+"), (None, "Unknown"),
])
def test_employee_band(spark, value, expected):
    assert one(spark, value, bands.employee_size_band, "bigint") == expected


@pytest.mark.parametrize("loss, records, hours, expected", [
    (None, None, 72.0, "Critical"), (None, 100_000, None, "High"), (0, None, None, "Medium"),
    (None, None, None, "Low"), (None, None, float("nan"), "Medium"), (50_000_000, None, None, "Critical"),
    (9_999_999, 99_999, 23.9, "Medium"),
])
def test_severity_band(spark, loss, records, hours, expected):
    df = spark.createDataFrame([(loss, records, hours)], "l bigint, r bigint, h double") \
        .withColumn("l", F.col("l").cast("decimal(38,9)"))
    got = df.select(bands.severity_band("l", "r", "h")).first()[0]
    assert got == expected


def test_flags(spark):
    df = spark.createDataFrame([(0.0, 0, None, 0.0)], "paid double, records bigint, demanded double, hours double")
    row = df.select(
        bands.is_ransom_case("demanded", "paid").alias("ransom"),
        bands.is_data_breach("records").alias("breach"),
        bands.is_operational_disruption("hours").alias("disruption"),
    ).first()
    assert (row.ransom, row.breach, row.disruption) == (True, True, False)


@pytest.mark.parametrize("lower, upper, expected", [(1, 2, True), (2, 2, True), (3, 2, False), (None, 2, False)])
def test_loss_range_valid(spark, lower, upper, expected):
    df = spark.createDataFrame([(lower, upper)], "a bigint, b bigint")
    assert df.select(bands.is_loss_range_valid("a", "b")).first()[0] is expected


@pytest.mark.parametrize("base, later, expected", [(100.0, 95.0, -0.05), (3.0, 4.0, 0.333333), (0.0, 5.0, None), (5.0, None, None)])
def test_pct_change(spark, base, later, expected):
    df = spark.createDataFrame([(base, later)], "b double, l double")
    assert df.select(bands.pct_change("b", "l")).first()[0] == expected


def test_calendar_of_an_iso_week_53_sunday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    row = df.select(*[v.alias(k) for k, v in calendar_columns(F.col("d")).items()]).first()
    assert (row.date_key, row.month_name, row.quarter_num, row.year_num, row.week_of_year,
            row.day_of_week_num, row.day_name, row.is_weekend) == (20210103, "January", 1, 2021, 53, 1, "Sunday", True)


@pytest.mark.parametrize("raw, lossless, lossy", [
    ("cafÃ©", "café", "café"),
    ("café", "café", "caf"),
    ("a→b", "a→b", "ab"),
    ("aâ†’b", "aâ†’b", "ab"),
    (None, None, None),
])
def test_encoding_repair(spark, raw, lossless, lossy):
    assert one(spark, raw, lambda v: repair_text(F.col(v))) == lossless
    assert one(spark, raw, lambda v: repair_text_lossy(F.col(v))) == lossy
