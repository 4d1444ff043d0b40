-- Board KPIs of the review year 2025 in long form.
-- uses: capital_trapped, inventory_positions, counted_po_lines, supplier_concentration, logistics_events_typed
WITH pos AS (SELECT * FROM inventory_positions WHERE YearMonth BETWEEN '202501' AND '202512'),
fill AS (SELECT * FROM counted_po_lines WHERE Year = 2025),
ev AS (SELECT t.* FROM logistics_events_typed t JOIN dim_date c ON t.date_id_event = c.Date_ID WHERE c.Year = 2025)
SELECT 'Capital_Trapped' AS KPI, 2025 AS Year, (SELECT sum(Capital_Trapped) FROM capital_trapped)::DOUBLE AS Value
UNION ALL SELECT 'Zero_Stock_Share', 2025, (SELECT CASE WHEN count(*) FILTER (WHERE Active) = 0 THEN NULL
  ELSE (count(*) FILTER (WHERE Zero_Stock))::DOUBLE / count(*) FILTER (WHERE Active) END FROM pos)
UNION ALL SELECT 'Low_Coverage_Share', 2025, (SELECT CASE WHEN count(*) FILTER (WHERE Active) = 0 THEN NULL
  ELSE (count(*) FILTER (WHERE Low_Coverage))::DOUBLE / count(*) FILTER (WHERE Active) END FROM pos)
UNION ALL SELECT 'Overstock_Share', 2025, (SELECT CASE WHEN count(*) FILTER (WHERE Active) = 0 THEN NULL
  ELSE (count(*) FILTER (WHERE Overstock))::DOUBLE / count(*) FILTER (WHERE Active) END FROM pos)
UNION ALL SELECT 'PO_Fill_Rate', 2025, (SELECT CASE WHEN sum(Ordered) = 0 THEN NULL ELSE sum(Received) / sum(Ordered) END FROM fill)
UNION ALL SELECT 'Underfilled_Units', 2025, (SELECT sum(Underfill) FROM fill)
UNION ALL SELECT 'Short_Line_Share', 2025, (SELECT CASE WHEN count(*) = 0 THEN NULL
  ELSE (count(*) FILTER (WHERE Received < Ordered))::DOUBLE / count(*) END FROM fill)
UNION ALL SELECT 'Top10_Supplier_Underfill_Share', 2025,
  (SELECT max(Cumulative_Share) FROM supplier_concentration WHERE Year = 2025 AND Rank <= 10)
UNION ALL SELECT 'SLA_Breach_Share', 2025, (SELECT CASE WHEN count(Late_Flag) = 0 THEN NULL
  ELSE (count(*) FILTER (WHERE Late_Flag = 1))::DOUBLE / count(Late_Flag) END FROM ev)
