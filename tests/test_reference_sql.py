"""Every query that has reference SQL returns the same rows as DuckDB
running that SQL over the same tables."""

import pytest

from shelfwise.plans import jobs, reference_sql

from tests.frames import assert_matches_sql


@pytest.mark.parametrize("name", ["bridge_mart", "supplier_scorecard", "dc_flows_mart", "inventory_mart"])
def test_marts_match_on_odd_rows(spark, name):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, odd)
    assert_matches_sql(df, odd, reference_sql(name))
