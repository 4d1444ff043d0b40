-- One row per written output with its row count and the suite's verdict.
-- uses: bridge_mart, supplier_scorecard, dc_flows_mart, dc_flows_summary, dc_to_store_flows, inventory_mart, demand_supply_by_category, demand_supply_by_store_type, demand_supply_abcxyz, demand_supply_heatmap, supplier_overall_summary, supplier_overall_extra_kpi, supplier_by_region, supplier_by_category, supplier_by_reliability_band, quality_suite
WITH counts AS (
  SELECT 'bridge_mart' AS Output, (SELECT count(*) FROM bridge_mart)::BIGINT AS Rows
UNION ALL SELECT 'supplier_scorecard' AS Output, (SELECT count(*) FROM supplier_scorecard)::BIGINT AS Rows
UNION ALL SELECT 'dc_flows_mart' AS Output, (SELECT count(*) FROM dc_flows_mart)::BIGINT AS Rows
UNION ALL SELECT 'dc_flows_summary' AS Output, (SELECT count(*) FROM dc_flows_summary)::BIGINT AS Rows
UNION ALL SELECT 'dc_to_store_flows' AS Output, (SELECT count(*) FROM dc_to_store_flows)::BIGINT AS Rows
UNION ALL SELECT 'inventory_mart' AS Output, (SELECT count(*) FROM inventory_mart)::BIGINT AS Rows
UNION ALL SELECT 'demand_supply_by_category' AS Output, (SELECT count(*) FROM demand_supply_by_category)::BIGINT AS Rows
UNION ALL SELECT 'demand_supply_by_store_type' AS Output, (SELECT count(*) FROM demand_supply_by_store_type)::BIGINT AS Rows
UNION ALL SELECT 'demand_supply_abcxyz' AS Output, (SELECT count(*) FROM demand_supply_abcxyz)::BIGINT AS Rows
UNION ALL SELECT 'demand_supply_heatmap' AS Output, (SELECT count(*) FROM demand_supply_heatmap)::BIGINT AS Rows
UNION ALL SELECT 'supplier_overall_summary' AS Output, (SELECT count(*) FROM supplier_overall_summary)::BIGINT AS Rows
UNION ALL SELECT 'supplier_overall_extra_kpi' AS Output, (SELECT count(*) FROM supplier_overall_extra_kpi)::BIGINT AS Rows
UNION ALL SELECT 'supplier_by_region' AS Output, (SELECT count(*) FROM supplier_by_region)::BIGINT AS Rows
UNION ALL SELECT 'supplier_by_category' AS Output, (SELECT count(*) FROM supplier_by_category)::BIGINT AS Rows
UNION ALL SELECT 'supplier_by_reliability_band' AS Output, (SELECT count(*) FROM supplier_by_reliability_band)::BIGINT AS Rows
UNION ALL SELECT 'quality_suite' AS Output, (SELECT count(*) FROM quality_suite)::BIGINT AS Rows
)
SELECT Output, Rows, (SELECT count(*) FROM quality_suite WHERE status = 'FAIL') = 0 AS Passed FROM counts
