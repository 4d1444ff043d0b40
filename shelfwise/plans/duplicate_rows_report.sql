-- Rows, exact repeated rows and repeated natural keys per table.
SELECT 'dim_date' AS "Table", (SELECT count(*) FROM dim_date)::BIGINT AS Rows,
       ((SELECT count(*) FROM dim_date) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_date)))::BIGINT AS Repeated_Rows,
       'Date_ID' AS Key_Columns,
       ((SELECT count(*) FROM dim_date) - (SELECT count(*) FROM (SELECT DISTINCT Date_ID FROM dim_date)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'dim_product' AS "Table", (SELECT count(*) FROM dim_product)::BIGINT AS Rows,
       ((SELECT count(*) FROM dim_product) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_product)))::BIGINT AS Repeated_Rows,
       'Product_ID' AS Key_Columns,
       ((SELECT count(*) FROM dim_product) - (SELECT count(*) FROM (SELECT DISTINCT Product_ID FROM dim_product)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'dim_store' AS "Table", (SELECT count(*) FROM dim_store)::BIGINT AS Rows,
       ((SELECT count(*) FROM dim_store) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_store)))::BIGINT AS Repeated_Rows,
       'Store_ID' AS Key_Columns,
       ((SELECT count(*) FROM dim_store) - (SELECT count(*) FROM (SELECT DISTINCT Store_ID FROM dim_store)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'dim_supplier' AS "Table", (SELECT count(*) FROM dim_supplier)::BIGINT AS Rows,
       ((SELECT count(*) FROM dim_supplier) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_supplier)))::BIGINT AS Repeated_Rows,
       'Supplier_ID' AS Key_Columns,
       ((SELECT count(*) FROM dim_supplier) - (SELECT count(*) FROM (SELECT DISTINCT Supplier_ID FROM dim_supplier)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'dim_channel' AS "Table", (SELECT count(*) FROM dim_channel)::BIGINT AS Rows,
       ((SELECT count(*) FROM dim_channel) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_channel)))::BIGINT AS Repeated_Rows,
       'Channel_ID' AS Key_Columns,
       ((SELECT count(*) FROM dim_channel) - (SELECT count(*) FROM (SELECT DISTINCT Channel_ID FROM dim_channel)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'dim_currency' AS "Table", (SELECT count(*) FROM dim_currency)::BIGINT AS Rows,
       ((SELECT count(*) FROM dim_currency) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_currency)))::BIGINT AS Repeated_Rows,
       'Currency_ID' AS Key_Columns,
       ((SELECT count(*) FROM dim_currency) - (SELECT count(*) FROM (SELECT DISTINCT Currency_ID FROM dim_currency)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'fact_sales' AS "Table", (SELECT count(*) FROM fact_sales)::BIGINT AS Rows,
       ((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)))::BIGINT AS Repeated_Rows,
       'Sales_Line_ID' AS Key_Columns,
       ((SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM (SELECT DISTINCT Sales_Line_ID FROM fact_sales)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'fact_returns' AS "Table", (SELECT count(*) FROM fact_returns)::BIGINT AS Rows,
       ((SELECT count(*) FROM fact_returns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_returns)))::BIGINT AS Repeated_Rows,
       'Return_ID' AS Key_Columns,
       ((SELECT count(*) FROM fact_returns) - (SELECT count(*) FROM (SELECT DISTINCT Return_ID FROM fact_returns)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'fact_inventory_snapshot' AS "Table", (SELECT count(*) FROM fact_inventory_snapshot)::BIGINT AS Rows,
       ((SELECT count(*) FROM fact_inventory_snapshot) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_inventory_snapshot)))::BIGINT AS Repeated_Rows,
       'Date_ID,Product_ID,Store_ID' AS Key_Columns,
       ((SELECT count(*) FROM fact_inventory_snapshot) - (SELECT count(*) FROM (SELECT DISTINCT Date_ID, Product_ID, Store_ID FROM fact_inventory_snapshot)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'fact_purchase_orders' AS "Table", (SELECT count(*) FROM fact_purchase_orders)::BIGINT AS Rows,
       ((SELECT count(*) FROM fact_purchase_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_purchase_orders)))::BIGINT AS Repeated_Rows,
       'PO_ID,PO_Line_ID' AS Key_Columns,
       ((SELECT count(*) FROM fact_purchase_orders) - (SELECT count(*) FROM (SELECT DISTINCT PO_ID, PO_Line_ID FROM fact_purchase_orders)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'fact_supplier_invoices' AS "Table", (SELECT count(*) FROM fact_supplier_invoices)::BIGINT AS Rows,
       ((SELECT count(*) FROM fact_supplier_invoices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_supplier_invoices)))::BIGINT AS Repeated_Rows,
       'Invoice_ID,PO_ID,PO_Line_ID' AS Key_Columns,
       ((SELECT count(*) FROM fact_supplier_invoices) - (SELECT count(*) FROM (SELECT DISTINCT Invoice_ID, PO_ID, PO_Line_ID FROM fact_supplier_invoices)))::BIGINT AS Repeated_Keys
UNION ALL
SELECT 'fact_logistics_events' AS "Table", (SELECT count(*) FROM fact_logistics_events)::BIGINT AS Rows,
       ((SELECT count(*) FROM fact_logistics_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_logistics_events)))::BIGINT AS Repeated_Rows,
       'event_id' AS Key_Columns,
       ((SELECT count(*) FROM fact_logistics_events) - (SELECT count(*) FROM (SELECT DISTINCT event_id FROM fact_logistics_events)))::BIGINT AS Repeated_Keys
