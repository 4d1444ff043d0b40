-- The bridge mart against its rebuild from raw facts, per measure, within 1e-6.
-- uses: bridge_mart, bridge_rebuild
WITH rows AS (
  SELECT CASE WHEN b.__in THEN b.Product_ID ELSE r.Product_ID END AS Product_ID, CASE WHEN b.__in THEN b.Store_ID ELSE r.Store_ID END AS Store_ID, CASE WHEN b.__in THEN b.YearMonth ELSE r.YearMonth END AS YearMonth,
         b.Units_Sold_Month AS m_Units_Sold_Month, b.Net_Sales_Month AS m_Net_Sales_Month, b.Gross_Profit_Month AS m_Gross_Profit_Month, b.Return_Qty_Month AS m_Return_Qty_Month, b.Units_Replenished_Month AS m_Units_Replenished_Month, b.Units_Shrinkage_Month AS m_Units_Shrinkage_Month, b.Stock_End_Month AS m_Stock_End_Month, b.PO_Qty_Ordered_Month AS m_PO_Qty_Ordered_Month, b.PO_Qty_Received_Month AS m_PO_Qty_Received_Month, r.Units_Sold_Month AS r_Units_Sold_Month, r.Net_Sales_Month AS r_Net_Sales_Month, r.Gross_Profit_Month AS r_Gross_Profit_Month, r.Return_Qty_Month AS r_Return_Qty_Month, r.Units_Replenished_Month AS r_Units_Replenished_Month, r.Units_Shrinkage_Month AS r_Units_Shrinkage_Month, r.Stock_End_Month AS r_Stock_End_Month, r.PO_Qty_Ordered_Month AS r_PO_Qty_Ordered_Month, r.PO_Qty_Received_Month AS r_PO_Qty_Received_Month
  FROM (SELECT *, true AS __in FROM bridge_mart) b FULL OUTER JOIN bridge_rebuild r ON b.Product_ID IS NOT DISTINCT FROM r.Product_ID AND b.Store_ID IS NOT DISTINCT FROM r.Store_ID AND b.YearMonth IS NOT DISTINCT FROM r.YearMonth
),
flags AS (
  SELECT Product_ID, Store_ID, YearMonth, 'bridge:Units_Sold_Month' AS subject, CAST(m_Units_Sold_Month AS DOUBLE) AS m, CAST(r_Units_Sold_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:Net_Sales_Month' AS subject, CAST(m_Net_Sales_Month AS DOUBLE) AS m, CAST(r_Net_Sales_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:Gross_Profit_Month' AS subject, CAST(m_Gross_Profit_Month AS DOUBLE) AS m, CAST(r_Gross_Profit_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:Return_Qty_Month' AS subject, CAST(m_Return_Qty_Month AS DOUBLE) AS m, CAST(r_Return_Qty_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:Units_Replenished_Month' AS subject, CAST(m_Units_Replenished_Month AS DOUBLE) AS m, CAST(r_Units_Replenished_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:Units_Shrinkage_Month' AS subject, CAST(m_Units_Shrinkage_Month AS DOUBLE) AS m, CAST(r_Units_Shrinkage_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:Stock_End_Month' AS subject, CAST(m_Stock_End_Month AS DOUBLE) AS m, CAST(r_Stock_End_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:PO_Qty_Ordered_Month' AS subject, CAST(m_PO_Qty_Ordered_Month AS DOUBLE) AS m, CAST(r_PO_Qty_Ordered_Month AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Product_ID, Store_ID, YearMonth, 'bridge:PO_Qty_Received_Month' AS subject, CAST(m_PO_Qty_Received_Month AS DOUBLE) AS m, CAST(r_PO_Qty_Received_Month AS DOUBLE) AS r FROM rows
),
subjects AS (SELECT * FROM (VALUES ('bridge:Units_Sold_Month'), ('bridge:Net_Sales_Month'), ('bridge:Gross_Profit_Month'), ('bridge:Return_Qty_Month'), ('bridge:Units_Replenished_Month'), ('bridge:Units_Shrinkage_Month'), ('bridge:Stock_End_Month'), ('bridge:PO_Qty_Ordered_Month'), ('bridge:PO_Qty_Received_Month')) t(subject)),
c AS (
  SELECT s.subject, count(f.subject) AS n_total, count(*) FILTER (WHERE abs(f.m - f.r) > 1e-6) AS n_bad,
         count(*) FILTER (WHERE (f.m IS NULL) <> (f.r IS NULL)) AS n_null,
         list(coalesce(CAST(f.Product_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(f.Store_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(f.YearMonth AS VARCHAR), 'null') ORDER BY f.Product_ID NULLS FIRST, f.Store_ID NULLS FIRST, f.YearMonth NULLS FIRST) FILTER (WHERE abs(f.m - f.r) > 1e-6) AS ex
  FROM subjects s LEFT JOIN flags f ON s.subject = f.subject GROUP BY s.subject
)
SELECT 'bridge' AS stage, 'metric_diff' AS "check", subject, n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, n_null::BIGINT AS n_null_mismatch,
       CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM c
