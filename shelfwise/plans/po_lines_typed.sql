-- PO lines with order year and both late flags normalised.
WITH p AS (
  SELECT f.*, c.Year AS Yr,
         CASE WHEN lower(regexp_replace(f.Is_Late, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'y', 'yes') THEN 1
              WHEN lower(regexp_replace(f.Is_Late, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'n', 'no') THEN 0 END AS LF,
         CASE WHEN lower(regexp_replace(f.Is_Late_PO, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'y', 'yes') THEN 1 ELSE 0 END AS LPF
  FROM fact_purchase_orders f LEFT JOIN dim_date c ON f.Date_ID_PO = c.Date_ID
)
SELECT PO_ID, PO_Line_ID, Supplier_ID, Product_ID, Store_ID, Yr::INTEGER AS Year,
       CASE WHEN lower(CAST(Order_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE Order_Qty END AS Order_Qty,
       CASE WHEN lower(CAST(Received_Qty AS VARCHAR)) LIKE '%nan' THEN NULL ELSE Received_Qty END AS Received_Qty,
       CASE WHEN lower(CAST(Lead_Time_Days_Planned AS VARCHAR)) LIKE '%nan' THEN NULL ELSE Lead_Time_Days_Planned END AS Lead_Time_Days_Planned,
       CASE WHEN lower(CAST(Lead_Time_Days_Actual AS VARCHAR)) LIKE '%nan' THEN NULL ELSE Lead_Time_Days_Actual END AS Lead_Time_Days_Actual,
       LF::INTEGER AS Late_Flag, LPF::INTEGER AS Late_PO_Flag, (LF = LPF) AS Flags_Agree
FROM p
