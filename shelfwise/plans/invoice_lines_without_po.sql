-- Invoice lines whose PO link matches no PO line, per missing pair.
SELECT f.PO_ID, f.PO_Line_ID, count(*)::BIGINT AS Invoice_Lines, count(DISTINCT f.Invoice_ID)::BIGINT AS Invoices,
       coalesce(sum(f.Invoiced_Amount), 0)::DECIMAL(28,2) AS Invoiced_Amount
FROM fact_supplier_invoices f
WHERE NOT EXISTS (SELECT 1 FROM fact_purchase_orders p WHERE p.PO_ID IS NOT DISTINCT FROM f.PO_ID
                                                        AND p.PO_Line_ID IS NOT DISTINCT FROM f.PO_Line_ID)
GROUP BY f.PO_ID, f.PO_Line_ID
