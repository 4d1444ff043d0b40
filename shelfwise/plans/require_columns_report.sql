-- Required columns missing from each mart job's input tables (exact case).
WITH req AS (SELECT * FROM (VALUES
  ('bridge_mart', 'dim_date', 'Date_ID'),
  ('bridge_mart', 'dim_date', 'Year'),
  ('bridge_mart', 'dim_date', 'MonthNumber'),
  ('bridge_mart', 'dim_product', 'Product_ID'),
  ('bridge_mart', 'dim_product', 'Brand'),
  ('bridge_mart', 'dim_product', 'Category'),
  ('bridge_mart', 'dim_product', 'Subcategory'),
  ('bridge_mart', 'dim_product', 'Price_Band'),
  ('bridge_mart', 'dim_product', 'Lifecycle_Flag'),
  ('bridge_mart', 'dim_store', 'Store_ID'),
  ('bridge_mart', 'dim_store', 'Store_Type'),
  ('bridge_mart', 'dim_store', 'Country'),
  ('bridge_mart', 'dim_store', 'Region'),
  ('bridge_mart', 'fact_sales', 'Date_ID'),
  ('bridge_mart', 'fact_sales', 'Product_ID'),
  ('bridge_mart', 'fact_sales', 'Store_ID'),
  ('bridge_mart', 'fact_sales', 'Units_Sold'),
  ('bridge_mart', 'fact_sales', 'Net_Sales'),
  ('bridge_mart', 'fact_sales', 'Gross_Profit'),
  ('bridge_mart', 'fact_returns', 'Date_ID_Return'),
  ('bridge_mart', 'fact_returns', 'Product_ID'),
  ('bridge_mart', 'fact_returns', 'Store_ID'),
  ('bridge_mart', 'fact_returns', 'Return_Qty'),
  ('bridge_mart', 'fact_inventory_snapshot', 'Date_ID'),
  ('bridge_mart', 'fact_inventory_snapshot', 'Product_ID'),
  ('bridge_mart', 'fact_inventory_snapshot', 'Store_ID'),
  ('bridge_mart', 'fact_inventory_snapshot', 'Units_Replenished'),
  ('bridge_mart', 'fact_inventory_snapshot', 'Units_Shrinkage'),
  ('bridge_mart', 'fact_inventory_snapshot', 'Stock_End'),
  ('bridge_mart', 'fact_purchase_orders', 'Date_ID_ActualArrival'),
  ('bridge_mart', 'fact_purchase_orders', 'Product_ID'),
  ('bridge_mart', 'fact_purchase_orders', 'Store_ID'),
  ('bridge_mart', 'fact_purchase_orders', 'Order_Qty'),
  ('bridge_mart', 'fact_purchase_orders', 'Received_Qty'),
  ('bridge_mart', 'fact_purchase_orders', 'Lead_Time_Days_Actual'),
  ('supplier_scorecard', 'dim_date', 'Date_ID'),
  ('supplier_scorecard', 'dim_date', 'Year'),
  ('supplier_scorecard', 'dim_date', 'Date'),
  ('supplier_scorecard', 'dim_supplier', 'Supplier_ID'),
  ('supplier_scorecard', 'dim_supplier', 'Supplier_Name'),
  ('supplier_scorecard', 'dim_supplier', 'Supplier_Category'),
  ('supplier_scorecard', 'dim_supplier', 'Region'),
  ('supplier_scorecard', 'dim_supplier', 'Country'),
  ('supplier_scorecard', 'dim_supplier', 'Reliability_Score'),
  ('supplier_scorecard', 'dim_supplier', 'Contract_Type'),
  ('supplier_scorecard', 'fact_purchase_orders', 'Supplier_ID'),
  ('supplier_scorecard', 'fact_purchase_orders', 'Date_ID_PO'),
  ('supplier_scorecard', 'fact_purchase_orders', 'PO_ID'),
  ('supplier_scorecard', 'fact_purchase_orders', 'Order_Qty'),
  ('supplier_scorecard', 'fact_purchase_orders', 'Received_Qty'),
  ('supplier_scorecard', 'fact_purchase_orders', 'Lead_Time_Days_Planned'),
  ('supplier_scorecard', 'fact_purchase_orders', 'Lead_Time_Days_Actual'),
  ('supplier_scorecard', 'fact_purchase_orders', 'Is_Late'),
  ('supplier_scorecard', 'fact_supplier_invoices', 'Supplier_ID'),
  ('supplier_scorecard', 'fact_supplier_invoices', 'Date_ID_Invoice'),
  ('supplier_scorecard', 'fact_supplier_invoices', 'Invoice_ID'),
  ('supplier_scorecard', 'fact_supplier_invoices', 'Invoiced_Amount'),
  ('supplier_scorecard', 'fact_supplier_invoices', 'Date_ID_Due'),
  ('supplier_scorecard', 'fact_supplier_invoices', 'Date_ID_Paid'),
  ('dc_flows_mart', 'dim_date', 'Date_ID'),
  ('dc_flows_mart', 'dim_date', 'Year'),
  ('dc_flows_mart', 'dim_date', 'MonthNumber'),
  ('dc_flows_mart', 'dim_store', 'Store_ID'),
  ('dc_flows_mart', 'dim_store', 'Is_Store'),
  ('dc_flows_mart', 'dim_store', 'Is_DC'),
  ('dc_flows_mart', 'fact_logistics_events', 'date_id_event'),
  ('dc_flows_mart', 'fact_logistics_events', 'from_store_id'),
  ('dc_flows_mart', 'fact_logistics_events', 'to_store_id'),
  ('inventory_mart', 'dim_date', 'Date_ID'),
  ('inventory_mart', 'dim_date', 'Year'),
  ('inventory_mart', 'dim_date', 'MonthNumber'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Date_ID'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Product_ID'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Store_ID'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Stock_Begin'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Units_Sold'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Units_Replenished'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Units_Shrinkage'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Units_Returned_Resellable'),
  ('inventory_mart', 'fact_inventory_snapshot', 'Stock_End')
) t(Job, "Table", Col)),
present AS (SELECT table_name, column_name FROM information_schema.columns)
SELECT Job, "Table",
       coalesce(list(Col ORDER BY Col) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM present p WHERE p.table_name = req."Table" AND p.column_name = req.Col)), []::VARCHAR[]) AS Missing_Columns,
       CASE WHEN count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM present p WHERE p.table_name = req."Table" AND p.column_name = req.Col)) > 0
            THEN 'FAIL' ELSE 'PASS' END AS Status
FROM req GROUP BY Job, "Table"
