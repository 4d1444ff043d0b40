-- Each invoice line with the first reason not to pay it.
WITH i AS (
  SELECT Invoice_ID, PO_ID, PO_Line_ID, count(*)::BIGINT AS Invoice_Lines,
         coalesce(sum(Invoiced_Amount), 0)::DECIMAL(28,2) AS Invoiced_Amount,
         bool_or(f.Supplier_ID IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM fact_purchase_orders p
           WHERE p.PO_ID = f.PO_ID AND p.PO_Line_ID = f.PO_Line_ID AND p.Supplier_ID = f.Supplier_ID)) AS Other
  FROM fact_supplier_invoices f GROUP BY Invoice_ID, PO_ID, PO_Line_ID
),
o AS (
  SELECT PO_ID, PO_Line_ID, coalesce(bool_or(Received_Qty > 0 AND NOT isnan(Received_Qty)), false) AS Received
  FROM fact_purchase_orders GROUP BY PO_ID, PO_Line_ID
)
SELECT i.Invoice_ID, i.PO_ID, i.PO_Line_ID, i.Invoice_Lines, i.Invoiced_Amount,
       CASE WHEN i.PO_ID IS NULL OR i.PO_Line_ID IS NULL THEN 'no_po'
            WHEN o.Received IS NULL THEN 'unknown_line'
            WHEN i.Other THEN 'other_supplier'
            WHEN NOT o.Received THEN 'not_received'
            WHEN i.Invoice_Lines > 1 OR count(*) OVER (PARTITION BY i.PO_ID, i.PO_Line_ID) > 1 THEN 'billed_again'
            ELSE 'matched' END AS Match_Status
FROM i LEFT JOIN o ON o.PO_ID = i.PO_ID AND o.PO_Line_ID = i.PO_Line_ID
