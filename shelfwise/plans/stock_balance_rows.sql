-- Each inventory row with theoretical closing stock and its difference to the booked one.
-- uses: inventory_mart
SELECT Date_ID, Product_ID, Store_ID, Stock_End,
       Stock_Begin - Units_Sold + Units_Replenished + Units_Returned_Resellable - Units_Shrinkage AS Stock_Theoretical,
       Stock_Begin - Units_Sold + Units_Replenished + Units_Returned_Resellable - Units_Shrinkage - Stock_End AS Stock_Diff,
       coalesce(round_even(Stock_Begin - Units_Sold + Units_Replenished + Units_Returned_Resellable - Units_Shrinkage - Stock_End, 6) = 0, false) AS Balanced
FROM inventory_mart
