-- The bridge measures rebuilt from the raw facts: monthly aggregates matched to the sales grains.
-- uses: sales_monthly, returns_monthly, inventory_monthly, po_monthly
SELECT s.*, r.Return_Qty_Month, i.Units_Replenished_Month, i.Units_Shrinkage_Month, i.Stock_End_Month,
       p.PO_Qty_Ordered_Month, p.PO_Qty_Received_Month, p.PO_LT_Actual_Avg
FROM sales_monthly s
LEFT JOIN returns_monthly r ON s.Product_ID IS NOT DISTINCT FROM r.Product_ID AND s.Store_ID IS NOT DISTINCT FROM r.Store_ID
                           AND s.YearMonth IS NOT DISTINCT FROM r.YearMonth
LEFT JOIN inventory_monthly i ON s.Product_ID IS NOT DISTINCT FROM i.Product_ID AND s.Store_ID IS NOT DISTINCT FROM i.Store_ID
                             AND s.YearMonth IS NOT DISTINCT FROM i.YearMonth
LEFT JOIN po_monthly p ON s.Product_ID IS NOT DISTINCT FROM p.Product_ID AND s.Store_ID IS NOT DISTINCT FROM p.Store_ID
                      AND s.YearMonth IS NOT DISTINCT FROM p.YearMonth
