-- Scorecard rows against the audit aggregates (line counts, PO-level late flag, stored delay and flag).
-- uses: supplier_scorecard
WITH cal AS (SELECT Date_ID, Year FROM dim_date),
po AS (
  SELECT f.Supplier_ID, c.Year::INTEGER AS Year, count(f.PO_Line_ID) AS PO_Lines_Count,
         coalesce(sum(CASE WHEN lower(CAST(f.Order_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Order_Qty END), 0) AS PO_Units_Ordered_Year,
         coalesce(sum(CASE WHEN lower(CAST(f.Received_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Received_Qty END), 0) AS PO_Units_Received_Year,
         avg(CASE WHEN lower(CAST(f.Lead_Time_Days_Planned AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Planned END) AS PO_LT_Planned_Avg,
         avg(CASE WHEN lower(CAST(f.Lead_Time_Days_Actual AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Lead_Time_Days_Actual END) AS PO_LT_Actual_Avg,
         sum(CASE WHEN lower(regexp_replace(f.Is_Late_PO, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'y', 'yes') THEN 1 ELSE 0 END) AS PO_Late_Count
  FROM fact_purchase_orders f LEFT JOIN cal c ON f.Date_ID_PO = c.Date_ID GROUP BY f.Supplier_ID, c.Year
),
inv AS (
  SELECT f.Supplier_ID, c.Year::INTEGER AS Year, count(DISTINCT f.Invoice_ID) AS Invoices_Count,
         coalesce(sum(f.Invoiced_Amount), 0) AS Invoiced_Amount_Year,
         avg(CASE WHEN lower(CAST(f.Payment_Delay_Days AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Payment_Delay_Days END) AS Payment_Delay_Days_Avg,
         sum(CASE WHEN lower(regexp_replace(f.Is_Invoice_Late, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'y', 'yes') THEN 1 ELSE 0 END) AS Invoices_Late_Count
  FROM fact_supplier_invoices f LEFT JOIN cal c ON f.Date_ID_Invoice = c.Date_ID GROUP BY f.Supplier_ID, c.Year
),
rows AS (
  SELECT s.Supplier_ID, s.Year, s.PO_Lines_Count AS m_PO_Lines_Count, s.PO_Units_Ordered_Year AS m_PO_Units_Ordered_Year, s.PO_Units_Received_Year AS m_PO_Units_Received_Year, s.PO_LT_Planned_Avg AS m_PO_LT_Planned_Avg, s.PO_LT_Actual_Avg AS m_PO_LT_Actual_Avg, s.PO_Late_Count AS m_PO_Late_Count, s.Invoices_Count AS m_Invoices_Count, s.Invoiced_Amount_Year AS m_Invoiced_Amount_Year, s.Payment_Delay_Days_Avg AS m_Payment_Delay_Days_Avg, s.Invoices_Late_Count AS m_Invoices_Late_Count,
         p.PO_Lines_Count AS r_PO_Lines_Count, p.PO_Units_Ordered_Year AS r_PO_Units_Ordered_Year, p.PO_Units_Received_Year AS r_PO_Units_Received_Year, p.PO_LT_Planned_Avg AS r_PO_LT_Planned_Avg, p.PO_LT_Actual_Avg AS r_PO_LT_Actual_Avg, p.PO_Late_Count AS r_PO_Late_Count, i.Invoices_Count AS r_Invoices_Count, i.Invoiced_Amount_Year AS r_Invoiced_Amount_Year, i.Payment_Delay_Days_Avg AS r_Payment_Delay_Days_Avg, i.Invoices_Late_Count AS r_Invoices_Late_Count
  FROM supplier_scorecard s
  LEFT JOIN po p ON s.Supplier_ID IS NOT DISTINCT FROM p.Supplier_ID AND s.Year IS NOT DISTINCT FROM p.Year
  LEFT JOIN inv i ON s.Supplier_ID IS NOT DISTINCT FROM i.Supplier_ID AND s.Year IS NOT DISTINCT FROM i.Year
),
flags AS (
  SELECT Supplier_ID, Year, 'supplier:PO_Lines_Count' AS subject, CAST(m_PO_Lines_Count AS DOUBLE) AS m, CAST(r_PO_Lines_Count AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:PO_Units_Ordered_Year' AS subject, CAST(m_PO_Units_Ordered_Year AS DOUBLE) AS m, CAST(r_PO_Units_Ordered_Year AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:PO_Units_Received_Year' AS subject, CAST(m_PO_Units_Received_Year AS DOUBLE) AS m, CAST(r_PO_Units_Received_Year AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:PO_LT_Planned_Avg' AS subject, CAST(m_PO_LT_Planned_Avg AS DOUBLE) AS m, CAST(r_PO_LT_Planned_Avg AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:PO_LT_Actual_Avg' AS subject, CAST(m_PO_LT_Actual_Avg AS DOUBLE) AS m, CAST(r_PO_LT_Actual_Avg AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:PO_Late_Count' AS subject, CAST(m_PO_Late_Count AS DOUBLE) AS m, CAST(r_PO_Late_Count AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:Invoices_Count' AS subject, CAST(m_Invoices_Count AS DOUBLE) AS m, CAST(r_Invoices_Count AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:Invoiced_Amount_Year' AS subject, CAST(m_Invoiced_Amount_Year AS DOUBLE) AS m, CAST(r_Invoiced_Amount_Year AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:Payment_Delay_Days_Avg' AS subject, CAST(m_Payment_Delay_Days_Avg AS DOUBLE) AS m, CAST(r_Payment_Delay_Days_Avg AS DOUBLE) AS r FROM rows
  UNION ALL SELECT Supplier_ID, Year, 'supplier:Invoices_Late_Count' AS subject, CAST(m_Invoices_Late_Count AS DOUBLE) AS m, CAST(r_Invoices_Late_Count AS DOUBLE) AS r FROM rows
),
subjects AS (SELECT * FROM (VALUES ('supplier:PO_Lines_Count'), ('supplier:PO_Units_Ordered_Year'), ('supplier:PO_Units_Received_Year'), ('supplier:PO_LT_Planned_Avg'), ('supplier:PO_LT_Actual_Avg'), ('supplier:PO_Late_Count'), ('supplier:Invoices_Count'), ('supplier:Invoiced_Amount_Year'), ('supplier:Payment_Delay_Days_Avg'), ('supplier:Invoices_Late_Count')) t(subject)),
c AS (
  SELECT s.subject, count(f.subject) AS n_total, count(*) FILTER (WHERE abs(f.m - f.r) > 1e-6) AS n_bad,
         count(*) FILTER (WHERE (f.m IS NULL) <> (f.r IS NULL)) AS n_null,
         list(coalesce(CAST(f.Supplier_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(f.Year AS VARCHAR), 'null') ORDER BY f.Supplier_ID NULLS FIRST, f.Year NULLS FIRST) FILTER (WHERE abs(f.m - f.r) > 1e-6) AS ex
  FROM subjects s LEFT JOIN flags f ON s.subject = f.subject GROUP BY s.subject
)
SELECT 'scorecard' AS stage, 'metric_diff' AS "check", subject, n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, n_null::BIGINT AS n_null_mismatch,
       CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM c
