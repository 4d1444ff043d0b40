-- PO lines with both quantities known, with order year and underfill.
SELECT f.Supplier_ID, f.Product_ID, c.Year::INTEGER AS Year, f.Order_Qty AS Ordered, f.Received_Qty AS Received,
       greatest(f.Order_Qty - f.Received_Qty, 0.0) AS Underfill
FROM fact_purchase_orders f LEFT JOIN dim_date c ON f.Date_ID_PO = c.Date_ID
WHERE f.Order_Qty IS NOT NULL AND lower(CAST(f.Order_Qty AS VARCHAR)) NOT LIKE '%nan' AND f.Received_Qty IS NOT NULL AND lower(CAST(f.Received_Qty AS VARCHAR)) NOT LIKE '%nan'
