"""Column expressions on small hand-built rows (made up for the test)."""

import math

from pyspark.sql import functions as F

from shelfwise.functions import expressions as X


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_flag_three_valued(spark):
    values = ["1", " yes", "TRUE ", "y", "0", "no", " N ", "false", "?", "t", "1.0", "", None, "\tY\t"]
    assert _eval(spark, values, X.normalize_flag) == [1, 1, 1, 1, 0, 0, 0, 0, None, None, None, None, None, 1]


def test_truthy_flag_two_valued(spark):
    assert _eval(spark, ["1", "Yes", "0", "?", None, "1.0"], X.truthy_flag) == [1, 1, 0, 0, 0, 0]


def test_number_from_text_accepts_plain_decimals_only(spark):
    values = [" 12 ", "12.0", "12e0", "-3.5", "+4", ".5", "1E+2", "n/a", "NaN", "1,5", "12a", "-", "", None]
    got = _eval(spark, values, X.number_from_text)
    assert got[:7] == [12.0, 12.0, 12.0, -3.5, 4.0, 0.5, 100.0]
    assert got[7:] == [None] * 7


def test_numbers_are_matched_once(spark):
    rows = spark.createDataFrame([(" 1\t",)], "v string").select(X.number_from_text("v").alias("number"))
    assert rows.first().number == 1.0
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert "regexp_replace" not in plan and plan.count("RLIKE") == 1


def test_flags_are_trimmed_without_a_pattern(spark):
    rows = spark.createDataFrame([(" \t\r\nYes\x0b\f ",)], "v string").select(X.normalize_flag("v"), X.truthy_flag("v"))
    assert tuple(rows.first()) == (1, 1)
    assert "regexp_replace" not in rows._jdf.queryExecution().analyzed().toString()


def test_nan_to_null(spark):
    got = _eval(spark, [1.5, float("nan"), None], X.nan_to_null, "v double")
    assert got == [1.5, None, None]


def test_reliability_band_left_closed(spark):
    values = [0.79999, 0.80, 0.85, 0.89999, 0.90, 1.0, None, float("nan")]
    got = _eval(spark, values, X.reliability_band, "v double")
    assert got == ["<0.80", "0.80–0.90", "0.80–0.90", "0.80–0.90", ">0.90", ">0.90", "Unknown", "Unknown"]


def test_year_month_label(spark):
    df = spark.createDataFrame([(2016, 1), (2025, 12), (None, 3), (2020, None)], "y int, m int")
    got = [r[0] for r in df.select(X.year_month_label("y", "m")).collect()]
    assert got == ["201601", "202512", None, None]


def test_safe_ratio_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (None, 1.0), (1.0, None)], "a double, b double")
    got = [r[0] for r in df.select(X.safe_ratio("a", "b")).collect()]
    assert got == [0.5, None, None, None]


def test_sum0_is_zero_for_all_missing(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 2.0)], "k string, v double")
    got = dict(df.groupBy("k").agg(X.sum0("v")).collect())
    assert got == {"a": 0.0, "b": 2.0}


def test_classify_flow_first_match_wins(spark):
    # from_id, from_store, from_dc, to_store, to_dc -> expected
    rows = [
        (None, None, None, 0.0, 1.0, "Supplier_to_DC"),
        (9001, 0.0, 1.0, 1.0, 0.0, "DC_to_Store"),
        (1001, 1.0, 0.0, 0.0, 1.0, "Store_to_DC"),
        (1001, 1.0, 0.0, 1.0, 0.0, "Store_to_Store"),
        (9001, 0.0, 1.0, 0.0, 1.0, "Other"),           # DC to DC
        (1240, 1.0, 1.0, 1.0, 0.0, "DC_to_Store"),     # hybrid origin counts as DC first
        (1001, 1.0, 0.0, 1.0, 1.0, "Store_to_DC"),     # into the hybrid store
        (1001, None, None, 1.0, 0.0, "Other"),         # null role flags
        (None, None, None, None, None, "Other"),       # unknown destination
    ]
    df = spark.createDataFrame(rows, "f long, fs double, fd double, ts double, td double, want string")
    out = df.select(X.classify_flow("f", F.col("fs"), F.col("fd"), F.col("ts"), F.col("td")).alias("got"), "want")
    for got, want in out.collect():
        assert got == want


def test_share_keeps_nulls_in_denominator(spark):
    df = spark.createDataFrame([(0.90,), (0.95,), (1.03,), (None,)], "v double")
    got = df.agg(X.share_of(F.col("v") < 0.95), X.share_of(F.col("v") > 1.02)).first()
    assert math.isclose(got[0], 0.25) and math.isclose(got[1], 0.25)
