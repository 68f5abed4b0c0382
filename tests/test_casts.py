"""Boundary cases of the text casts and the label and band rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from autotrove.functions.casts import to_decimal, to_finite_double, to_integer, to_timestamp_seconds
from autotrove.functions.labels import blank_to_null, joined_key, relabel
from autotrove.operators.cleaning import (
    inventory_risk_segment,
    inventory_speed_segment,
    mileage_band,
    mileage_band_sort,
    power_band,
)
from autotrove.rules import DEFAULT_RULES


def _eval(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_cast_accepts_only_sign_and_digits(spark):
    values = [" 950 ", "12.5", "-1", "+7", "2004.0", "n/a", "", None, "2147483648", "1e3"]
    assert _eval(spark, values, to_integer) == [950, None, -1, 7, None, None, None, None, None, None]
    assert _eval(spark, ["2147483648"], lambda c: to_integer(c, "bigint")) == [2147483648]


def test_decimal_cast_rounds_half_up_and_rejects_words(spark):
    values = ["99.995", "99.99", "100000.01", " 4999.37 ", "n/a", "", "NaN", "1e3"]
    got = _eval(spark, values, to_decimal)
    assert got == [Decimal("100.00"), Decimal("99.99"), Decimal("100000.01"), Decimal("4999.37"),
                   None, None, None, None]


def test_double_cast_drops_non_finite(spark):
    assert _eval(spark, ["51.25", "NaN", "Infinity", "", "1e2"], to_finite_double) == [51.25, None, None, None, 100.0]


def test_timestamps_round_to_whole_seconds_and_reject_bad_dates(spark):
    values = ["2016-03-24 23:59:59.6", "2016-03-24 10:00:00.4", "2016-03-05", "2016-02-30 00:00:00",
              "2016-13-01 10:00:00", "not a date", "", "2016"]
    got = _eval(spark, values, to_timestamp_seconds)
    assert got == [dt.datetime(2016, 3, 25), dt.datetime(2016, 3, 24, 10), dt.datetime(2016, 3, 5),
                   None, None, None, None, None]


def test_blank_to_null_trims_only_spaces(spark):
    nbsp = " "
    assert _eval(spark, ["  ", "", " a ", nbsp], blank_to_null) == [None, None, "a", nbsp]


def test_relabel_is_case_insensitive_and_passes_unknown_codes(spark):
    got = _eval(spark, ["manuell", "Manuell", "AUTOMATIK", None, "cvt"],
                lambda c: relabel(c, DEFAULT_RULES.gearbox_labels, DEFAULT_RULES.unknown_label))
    assert got == ["Manual", "Manual", "Automatic", "Unknown", "cvt"]


def test_mileage_power_speed_and_risk_bands(spark):
    km = [-1, 49999, 50000, 99999, 100000, 149999, 150000, None]
    assert _eval(spark, km, mileage_band_sort, "int") == [1, 1, 2, 2, 3, 3, 4, 4]
    assert _eval(spark, [None], mileage_band, "int") == ["150K+"]
    assert _eval(spark, [74, 75, 149, 150, 249, 250], power_band, "int") == [
        "Low Power", "Standard", "Standard", "Performance", "Performance", "High Performance"]
    assert _eval(spark, [6, 7, 30, 31], inventory_speed_segment, "int") == [
        "Fast Moving", "Normal", "Normal", "Slow Moving"]
    df = spark.createDataFrame([(31, 150000), (31, None), (3, 150000), (3, None)], "d int, k int")
    got = [r[0] for r in df.select(inventory_risk_segment(F.col("d"), F.col("k"))).collect()]
    assert got == ["High Risk", "Slow Moving Risk", "High Mileage Risk", "Normal"]


def test_model_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([("audi", None), (None, None), ("vw", "golf")], "b string, m string")
    got = [r[0] for r in df.select(joined_key(F.col("b"), F.col("m"))).collect()]
    assert got == ["audi | ", " | ", "vw | golf"]


def test_a_trailing_line_end_is_no_number(spark):
    row = spark.createDataFrame([("2004\n", "12.5\n", "2016-03-05 10:00:00\n")], "i string, d string, t string").select(
        to_integer(F.col("i")), to_decimal(F.col("d")), to_timestamp_seconds(F.col("t"))).first()
    assert tuple(row) == (None, None, None)
