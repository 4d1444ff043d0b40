"""Column contracts and role resolution (names made up for the test)."""

import pytest

from shelfwise.sources.contracts import (MissingColumnsError, check_job_inputs, conform_columns,
                                         required_columns_report, resolve_column)
from shelfwise.sources.tables import Tables


def test_resolve_column_first_candidate_any_case():
    cols = ["qty", "Units_Moved", "UNITS_ACTUAL"]
    assert resolve_column(cols, ["Units_Actual", "Units_Moved", "Qty"]) == "UNITS_ACTUAL"
    assert resolve_column(["Qty", "qty"], ["qty"]) == "qty"
    assert resolve_column(["a"], ["b"]) is None


def test_missing_columns_are_all_named(spark, sf001):
    tables = Tables(spark, sf001)
    broken = tables.with_tables(fact_sales=tables["fact_sales"].drop("Units_Sold", "Net_Sales"))
    with pytest.raises(MissingColumnsError) as err:
        check_job_inputs("bridge_mart", broken)
    assert "Net_Sales" in str(err.value) and "Units_Sold" in str(err.value)
    rows = {(r.Job, r.Table): r for r in required_columns_report(spark, broken).collect()}
    assert rows[("bridge_mart", "fact_sales")].Missing_Columns == ["Net_Sales", "Units_Sold"]
    assert rows[("bridge_mart", "fact_sales")].Status == "FAIL"
    assert rows[("inventory_mart", "fact_inventory_snapshot")].Status == "PASS"


def test_conform_columns_picks_roles_and_defaults(spark):
    # Column names and values made up for the test.
    df = spark.createDataFrame([(1, "7", "x")], "EVENT_ID long, qty string, Extra string")
    out = conform_columns(df, {"event_id": ["event_id"], "volume": ["Units_Actual", "Qty"], "damage": ["Damage_Qty"],
                               "planned": ["Units_Planned"]}, defaults={"planned": 1.0})
    assert out.columns == ["event_id", "volume", "planned"]
    assert out.first().asDict() == {"event_id": 1, "volume": "7", "planned": 1.0}


def test_coerce_helpers(spark):

    from shelfwise.functions import coerce_date
    from shelfwise.operators import attach_dimension, coerce_numeric

    df = spark.createDataFrame([(1, " 3.5", float("nan"), "2024-02-29"), (2, "n/a", 1.0, "29/02/2024")],
                               "k long, a string, b double, d string")
    got = coerce_numeric(df, ["a", "b", "missing"]).select("k", "a", "b", coerce_date("d").alias("d")).collect()
    assert [(r.a, r.b) for r in got] == [(3.5, None), (None, 1.0)]
    assert str(got[0].d) == "2024-02-29" and got[1].d is None
    dim = spark.createDataFrame([(1, "one")], "k long, name string")
    joined = attach_dimension(df.select("k").union(spark.createDataFrame([(None,)], "k long")), dim, "k", ["name"])
    assert sorted((r.k or 0, r.name or "") for r in joined.collect()) == [(0, ""), (1, "one"), (2, "")]


def test_scale_conf_grows_with_input():
    from shelfwise.session import scale_conf

    small, large = scale_conf(10 * 2**30), scale_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
