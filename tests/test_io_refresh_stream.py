"""Delimited text round trips, the month-scoped refresh, the streaming
tables and plan shapes.  Text values are made up for the test."""

import math
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.plans import jobs, marts
from shelfwise.plans.refresh import BRIDGE_MONTH_KEYS, refresh_bridge_months
from shelfwise.plans.writing import write_table
from shelfwise.sources.delimited import NULL_TOKENS, detect_delimiter, read_delimited, read_delimited_typed, write_delimited
from shelfwise.streaming import lanes

from tests.frames import assert_same_rows, spark_rows

ODD_TEXT = [' lead and trail ', 'semi;colon', 'comma, here', 'quote " inside', '"', 'line\nbreak',
            'Ünïcödé ✓', '', None, 'NA', 'null']


def test_detect_delimiter():
    assert detect_delimiter('﻿a;b;"c,d";e') == ";"
    assert detect_delimiter("a,b,c") == ","
    assert detect_delimiter("a\tb") == "\t"


def test_typed_round_trip_is_exact(spark, tmp_path):
    rows = [(i, t, float(v), Decimal(d)) for i, (t, v, d) in enumerate(zip(
        ODD_TEXT, [0.1, 1 / 3, 1e-300, -0.0, 123456789.123456789, float("nan"), 2.5e17, 7.0, 1.0, 3.0, 4.0],
        ["1.10", "-2.05", "0.00", "12345678901234.99", "1.00", "2.00", "3.00", "4.00", "5.00", "6.00", "7.00"]))]
    rows.append((99, "x", None, None))
    df = spark.createDataFrame(rows, "id long, t string, v double, d decimal(28,2)")
    path = str(tmp_path / "export")
    write_delimited(df, path)
    write_delimited(df, path)       # writing twice replaces the first export
    back = read_delimited_typed(spark, path, df.schema)
    assert back.count() == df.count()
    a = {r.id: r for r in back.collect()}
    for r in df.collect():
        b = a[r.id]
        assert b.t == r.t and b.d == r.d
        assert (b.v is None and r.v is None) or (math.isnan(b.v) and math.isnan(r.v)) or \
            (b.v == r.v and math.copysign(1, b.v) == math.copysign(1, r.v))


def test_read_delimited_maps_null_tokens_except_kept_values(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('﻿id;Region;name\n1;NA;N/A\n2;EU;" padded "\n3;;"a;b"\n4;None;"say ""hi"""\n', encoding="utf-8")
    df = read_delimited(spark, str(path), null_tokens=NULL_TOKENS, keep_tokens={"Region": ["NA"]})
    assert df.columns == ["id", "Region", "name"]
    got = {r.id: (r.Region, r.name) for r in df.collect()}
    assert got == {"1": ("NA", None), "2": ("EU", " padded "), "3": (None, "a;b"), "4": (None, 'say "hi"')}


def test_missing_file_names_the_path(spark, tmp_path):
    missing = str(tmp_path / "nope.csv")
    try:
        read_delimited(spark, missing)
    except Exception as err:
        assert "nope.csv" in str(err)
    else:
        raise AssertionError("expected an error")


def test_month_refresh_equals_full_build(spark, sf001, tmp_path):
    s = jobs.star(spark, sf001)
    first, new = {}, {}
    for fact, key in BRIDGE_MONTH_KEYS.items():
        early = F.coalesce(F.col(key) < 20230101, F.lit(False))
        first[fact], new[fact] = s[fact].where(early), s[fact].where(~early)
    path = str(tmp_path / "bridge")
    write_table(jobs.build_bridge(s.with_tables(**first)), path, ["YearMonth"])
    schema = jobs.build_bridge(s).schema

    def untouched_files():
        files = spark.read.schema(schema).parquet(path).inputFiles()
        return sorted(f for f in files if "YearMonth=20" in f and f.split("YearMonth=")[1][:4] < "2022")

    untouched_before = untouched_files()
    refresh_bridge_months(s, path, new)
    out = refresh_bridge_months(s, path, new)                  # a second run changes nothing
    assert_same_rows(spark_rows(out), spark_rows(jobs.build_bridge(s)), out.columns)
    assert untouched_before
    assert untouched_files() == untouched_before


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)
    time.sleep(0.05)


def test_streams_resume_and_equal_the_batch_results(spark, sf001, tmp_path):
    s = jobs.star(spark, sf001)
    events = s["fact_logistics_events"]
    landing, cp1, cp2 = str(tmp_path / "landing"), str(tmp_path / "cp1"), str(tmp_path / "cp2")
    out1, out2 = str(tmp_path / "lanes"), str(tmp_path / "sla")
    ordered = events.withColumn("__h", F.hash("event_id", "recorded_at") % 3)
    parts = [ordered.where(F.abs(F.col("__h")) == i).drop("__h") for i in range(3)]

    def run():
        lanes.start_lane_mart_stream(spark, landing, events.schema, s.calendar, s.roles, out1, cp1,
                                     max_files_per_trigger=1).awaitTermination()
        lanes.start_sla_stream(spark, landing, events.schema, s.calendar, out2, cp2,
                               max_files_per_trigger=1).awaitTermination()

    _land(parts[0], landing)
    run()
    for p in parts[1:]:
        _land(p, landing)
    run()
    run()                                                        # nothing new: no double counting
    got = lanes.read_table(spark, out1, lanes.LANE_MART_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(jobs.build_lanes(s)), got.columns)
    sla = lanes.read_table(spark, out2, lanes.SLA_SCHEMA)
    assert_same_rows(spark_rows(sla), spark_rows(jobs.sla_breach_trend(spark, sf001)), sla.columns)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_bridge_shuffles_the_facts_once(spark, sf01, capsys):
    text = _plan(jobs.build_bridge(jobs.star(spark, sf01)), capsys)
    assert text.count("hashpartitioning(Product_ID") == 1
    assert "Union" in text and "BroadcastHashJoin" in text


def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf01, capsys):
    for name in ("sales_monthly", "supplier_scorecard", "dc_flows_summary", "zero_stock_share",
                 "supplier_concentration", "check_foreign_keys", "reconcile_bridge", "dc_throughput"):
        text = _plan(getattr(jobs, name)(spark, sf01), capsys)
        assert "EvalPython" not in text and "PythonUDF" not in text, name
    text = _plan(jobs.sales_monthly(spark, sf01), capsys)
    assert "ReadSchema: struct<Date_ID:bigint,Product_ID:bigint,Store_ID:bigint,Units_Sold:double," in text
    assert "Sales_Line_ID" not in text


def test_replayed_batch_reapplies_its_staged_merge(spark, tmp_path):
    # Rows made up for the test: an upsert whose table swap is interrupted
    # is replayed with the same batch id and must not lose untouched keys.
    path = str(tmp_path / "t")
    first = spark.createDataFrame([("202401", 1, 1.0), ("202401", 2, 2.0), ("202402", 3, 3.0)],
                                  "YearMonth string, k long, v double")
    lanes.upsert_by_key(first, path, ["k"], batch_id=0)
    update = spark.createDataFrame([("202401", 2, 20.0)], "YearMonth string, k long, v double")
    lanes.upsert_by_key(update, path, ["k"], batch_id=1)
    # Simulate a crash that wiped month 202401 after staging: replay batch 1.
    spark.createDataFrame([("202401", 9, 9.0)], "YearMonth string, k long, v double").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("YearMonth").parquet(path)
    lanes.upsert_by_key(update, path, ["k"], batch_id=1)
    got = sorted((r.k, r.v) for r in spark.read.schema("k long, v double, YearMonth string").parquet(path).collect())
    assert got == [(1, 1.0), (2, 20.0), (3, 3.0)]


def test_bounded_broadcast_hints_only_small_sides(spark, capsys):
    from shelfwise.operators.lookups import bounded_broadcast

    small = spark.range(5)
    big = spark.range(50)
    capsys.readouterr()
    bounded_broadcast(small, max_rows=10).explain(mode="extended")
    assert "ResolvedHint (strategy=broadcast)" in capsys.readouterr().out
    bounded_broadcast(big, max_rows=10).explain(mode="extended")
    assert "strategy=broadcast" not in capsys.readouterr().out


def test_a_second_query_on_the_same_table_loses_nothing(spark, tmp_path):
    # Rows made up for the test: a new checkpoint starts again at batch 0.
    path, schema = str(tmp_path / "t"), "YearMonth string, k long, v double"
    lanes.upsert_by_key(spark.createDataFrame([("202401", 1, 1.0)], schema), path, ["k"], batch_id=0, query_id="a")
    lanes.upsert_by_key(spark.createDataFrame([("202401", 1, 5.0), ("202402", 2, 2.0)], schema), path, ["k"],
                        batch_id=0, query_id="b")
    got = sorted((r.k, r.v) for r in spark.read.schema("k long, v double, YearMonth string").parquet(path).collect())
    assert got == [(1, 5.0), (2, 2.0)]
    assert sorted(p.name for p in (tmp_path / "t" / "_staging").iterdir()) == ["a", "a_done", "b", "b_done"]


def test_published_tables_have_one_place_for_all_applications(spark, tmp_path):
    from shelfwise.session import OUTPUT_SETTING, outputs_dir, work_dir

    application = work_dir(spark).rsplit("/", 2)[1]
    assert application not in outputs_dir(spark, "x")
    spark.conf.set(OUTPUT_SETTING, str(tmp_path))
    try:
        assert outputs_dir(spark, "x") == f"{tmp_path}/x"
    finally:
        spark.conf.unset(OUTPUT_SETTING)


def test_month_filter_reaches_the_scan(spark):
    from shelfwise.plans.refresh import _dates_within

    days = [(d,) for d in (20231231, 20240101, 20240229, 20240301, 20241231, 20250101, 20250201)]
    kept = spark.createDataFrame(days, "d long").where(_dates_within("d", ["202401", "202402", "202412", "202501"]))
    assert [r.d for r in kept.collect()] == [20240101, 20240229, 20241231, 20250101]
