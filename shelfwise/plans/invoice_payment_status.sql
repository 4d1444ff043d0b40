-- Per invoice line: delay from calendar dates, unpaid/late status, agreement of stored values.
WITH l AS (
  SELECT f.*, (cp.Date - cd.Date) AS Delay, cp.Date AS Paid,
         CASE WHEN lower(CAST(f.Payment_Delay_Days AS VARCHAR)) LIKE '%nan' THEN NULL ELSE f.Payment_Delay_Days END AS Stored,
         lower(regexp_replace(f.Is_Invoice_Late, '^\s+|\s+$', '', 'g')) AS tok
  FROM fact_supplier_invoices f
  LEFT JOIN dim_date cd ON f.Date_ID_Due = cd.Date_ID
  LEFT JOIN dim_date cp ON f.Date_ID_Paid = cp.Date_ID
)
SELECT Invoice_ID, Supplier_ID, PO_ID, PO_Line_ID, Delay::INTEGER AS Delay_Days, Paid IS NULL AS Is_Unpaid,
       coalesce(Delay > 0, false) AS Is_Late, (Stored = Delay) AS Stored_Delay_Agrees,
       CASE WHEN tok IN ('1', 'true', 'y', 'yes') THEN 1 WHEN tok IN ('0', 'false', 'n', 'no') THEN 0 END::INTEGER AS Stored_Late_Flag
FROM l
