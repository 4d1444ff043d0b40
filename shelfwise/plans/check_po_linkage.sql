-- Distinct invoice PO links with no matching PO line; null components compare equal.
WITH inv AS (SELECT DISTINCT PO_ID, PO_Line_ID FROM fact_supplier_invoices),
po AS (SELECT DISTINCT PO_ID, PO_Line_ID FROM fact_purchase_orders),
m AS (
  SELECT i.*, NOT EXISTS (SELECT 1 FROM po p WHERE p.PO_ID IS NOT DISTINCT FROM i.PO_ID
                                              AND p.PO_Line_ID IS NOT DISTINCT FROM i.PO_Line_ID) AS missing
  FROM inv i
),
c AS (
  SELECT count(*) AS n_total, count(*) FILTER (WHERE missing) AS n_bad,
         list(coalesce(CAST(PO_ID AS VARCHAR), 'null') || '-' || coalesce(CAST(PO_Line_ID AS VARCHAR), 'null')
              ORDER BY PO_ID NULLS FIRST, PO_Line_ID NULLS FIRST) FILTER (WHERE missing) AS ex
  FROM m
)
SELECT 'keys' AS stage, 'po_linkage' AS "check", 'fact_supplier_invoices.(PO_ID, PO_Line_ID)' AS subject,
       n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, 0::BIGINT AS n_null_mismatch,
       CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM c
