-- Invoicing and payment delay per supplier and invoice year.
WITH cal AS (SELECT Date_ID, Year, Date FROM dim_date),
lines AS (
  SELECT f.Supplier_ID, ci.Year::INTEGER AS Year, f.Invoice_ID, f.Invoiced_Amount,
         (cp.Date - cd.Date) AS Delay
  FROM fact_supplier_invoices f
  LEFT JOIN cal ci ON f.Date_ID_Invoice = ci.Date_ID
  LEFT JOIN cal cd ON f.Date_ID_Due = cd.Date_ID
  LEFT JOIN cal cp ON f.Date_ID_Paid = cp.Date_ID
),
agg AS (
  SELECT Supplier_ID, Year,
         count(DISTINCT Invoice_ID)::BIGINT AS Invoices_Count,
         coalesce(sum(Invoiced_Amount), 0)::DECIMAL(28,2) AS Invoiced_Amount_Year,
         avg(Delay)::DOUBLE AS Payment_Delay_Days_Avg,
         count(*) FILTER (WHERE Delay > 0)::BIGINT AS Invoices_Late_Count
  FROM lines GROUP BY Supplier_ID, Year
)
SELECT *, CASE WHEN Invoices_Count = 0 THEN NULL ELSE Invoices_Late_Count / Invoices_Count END AS Invoices_Pct_Late
FROM agg
