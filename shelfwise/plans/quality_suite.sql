-- Every check's report rows, as one report.
-- uses: check_foreign_keys, check_po_linkage, check_grain, check_row_count, check_stock_balance, check_key_coverage, reconcile_bridge, reconcile_scorecard, reconcile_dc_flows
SELECT * FROM check_foreign_keys
UNION ALL
SELECT * FROM check_po_linkage
UNION ALL
SELECT * FROM check_grain
UNION ALL
SELECT * FROM check_row_count
UNION ALL
SELECT * FROM check_stock_balance
UNION ALL
SELECT * FROM check_key_coverage
UNION ALL
SELECT * FROM reconcile_bridge
UNION ALL
SELECT * FROM reconcile_scorecard
UNION ALL
SELECT * FROM reconcile_dc_flows
