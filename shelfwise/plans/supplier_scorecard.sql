-- Supplier-years with POs or invoices, one row per matching supplier registration.
-- uses: supplier_po_yearly, supplier_invoice_yearly
SELECT coalesce(p.Supplier_ID, i.Supplier_ID) AS Supplier_ID,
       CASE WHEN p.Supplier_ID IS NOT NULL THEN p.Year ELSE i.Year END AS Year,
       p.PO_Lines_Count, p.PO_Units_Ordered_Year, p.PO_Units_Received_Year, p.PO_LT_Planned_Avg,
       p.PO_LT_Actual_Avg, p.PO_Late_Count, p.PO_FillRate_Year, p.PO_Pct_Late,
       i.Invoices_Count, i.Invoiced_Amount_Year, i.Payment_Delay_Days_Avg, i.Invoices_Late_Count, i.Invoices_Pct_Late,
       d.Supplier_Name, d.Supplier_Category, d.Region, d.Country,
       CASE WHEN lower(CAST(d.Reliability_Score AS VARCHAR)) LIKE '%nan' THEN NULL ELSE d.Reliability_Score END AS Reliability_Score,
       d.Contract_Type
FROM supplier_po_yearly p
FULL OUTER JOIN supplier_invoice_yearly i
  ON p.Supplier_ID IS NOT DISTINCT FROM i.Supplier_ID AND p.Year IS NOT DISTINCT FROM i.Year
LEFT JOIN dim_supplier d ON coalesce(p.Supplier_ID, i.Supplier_ID) = d.Supplier_ID
