-- Distinct orphan keys per foreign-key rule.
WITH keys AS (
  SELECT 'fact_sales.Date_ID' AS subject, 'date' AS target, CAST(Date_ID AS BIGINT) AS key_value FROM fact_sales
  UNION ALL SELECT 'fact_sales.Product_ID' AS subject, 'product' AS target, CAST(Product_ID AS BIGINT) AS key_value FROM fact_sales
  UNION ALL SELECT 'fact_sales.Channel_ID' AS subject, 'channel' AS target, CAST(Channel_ID AS BIGINT) AS key_value FROM fact_sales
  UNION ALL SELECT 'fact_sales.Store_ID' AS subject, 'store' AS target, CAST(Store_ID AS BIGINT) AS key_value FROM fact_sales
  UNION ALL SELECT 'fact_sales.Currency_ID' AS subject, 'currency' AS target, CAST(Currency_ID AS BIGINT) AS key_value FROM fact_sales
  UNION ALL SELECT 'fact_returns.Product_ID' AS subject, 'product' AS target, CAST(Product_ID AS BIGINT) AS key_value FROM fact_returns
  UNION ALL SELECT 'fact_returns.Channel_ID' AS subject, 'channel' AS target, CAST(Channel_ID AS BIGINT) AS key_value FROM fact_returns
  UNION ALL SELECT 'fact_returns.Store_ID' AS subject, 'store' AS target, CAST(Store_ID AS BIGINT) AS key_value FROM fact_returns
  UNION ALL SELECT 'fact_returns.Currency_ID' AS subject, 'currency' AS target, CAST(Currency_ID AS BIGINT) AS key_value FROM fact_returns
  UNION ALL SELECT 'fact_returns.Date_ID' AS subject, 'date' AS target, CAST(Date_ID AS BIGINT) AS key_value FROM fact_returns
  UNION ALL SELECT 'fact_returns.Date_ID_Return' AS subject, 'date' AS target, CAST(Date_ID_Return AS BIGINT) AS key_value FROM fact_returns
  UNION ALL SELECT 'fact_inventory_snapshot.Date_ID' AS subject, 'date' AS target, CAST(Date_ID AS BIGINT) AS key_value FROM fact_inventory_snapshot
  UNION ALL SELECT 'fact_inventory_snapshot.Product_ID' AS subject, 'product' AS target, CAST(Product_ID AS BIGINT) AS key_value FROM fact_inventory_snapshot
  UNION ALL SELECT 'fact_inventory_snapshot.Store_ID' AS subject, 'store' AS target, CAST(Store_ID AS BIGINT) AS key_value FROM fact_inventory_snapshot
  UNION ALL SELECT 'fact_purchase_orders.Product_ID' AS subject, 'product' AS target, CAST(Product_ID AS BIGINT) AS key_value FROM fact_purchase_orders
  UNION ALL SELECT 'fact_purchase_orders.Store_ID' AS subject, 'store' AS target, CAST(Store_ID AS BIGINT) AS key_value FROM fact_purchase_orders
  UNION ALL SELECT 'fact_purchase_orders.Supplier_ID' AS subject, 'supplier' AS target, CAST(Supplier_ID AS BIGINT) AS key_value FROM fact_purchase_orders
  UNION ALL SELECT 'fact_purchase_orders.Currency_ID' AS subject, 'currency' AS target, CAST(Currency_ID AS BIGINT) AS key_value FROM fact_purchase_orders
  UNION ALL SELECT 'fact_purchase_orders.Date_ID_PO' AS subject, 'date' AS target, CAST(Date_ID_PO AS BIGINT) AS key_value FROM fact_purchase_orders
  UNION ALL SELECT 'fact_purchase_orders.Date_ID_ExpectedArrival' AS subject, 'date' AS target, CAST(Date_ID_ExpectedArrival AS BIGINT) AS key_value FROM fact_purchase_orders
  UNION ALL SELECT 'fact_purchase_orders.Date_ID_ActualArrival' AS subject, 'date' AS target, CAST(Date_ID_ActualArrival AS BIGINT) AS key_value FROM fact_purchase_orders
  UNION ALL SELECT 'fact_supplier_invoices.Supplier_ID' AS subject, 'supplier' AS target, CAST(Supplier_ID AS BIGINT) AS key_value FROM fact_supplier_invoices
  UNION ALL SELECT 'fact_supplier_invoices.Currency_ID' AS subject, 'currency' AS target, CAST(Currency_ID AS BIGINT) AS key_value FROM fact_supplier_invoices
  UNION ALL SELECT 'fact_supplier_invoices.Date_ID_Invoice' AS subject, 'date' AS target, CAST(Date_ID_Invoice AS BIGINT) AS key_value FROM fact_supplier_invoices
  UNION ALL SELECT 'fact_supplier_invoices.Date_ID_Due' AS subject, 'date' AS target, CAST(Date_ID_Due AS BIGINT) AS key_value FROM fact_supplier_invoices
  UNION ALL SELECT 'fact_supplier_invoices.Date_ID_Paid' AS subject, 'date' AS target, CAST(Date_ID_Paid AS BIGINT) AS key_value FROM fact_supplier_invoices
  UNION ALL SELECT 'fact_logistics_events.product_id' AS subject, 'product' AS target, CAST(product_id AS BIGINT) AS key_value FROM fact_logistics_events
  UNION ALL SELECT 'fact_logistics_events.from_store_id' AS subject, 'store' AS target, CAST(from_store_id AS BIGINT) AS key_value FROM fact_logistics_events
  UNION ALL SELECT 'fact_logistics_events.to_store_id' AS subject, 'store' AS target, CAST(to_store_id AS BIGINT) AS key_value FROM fact_logistics_events
  UNION ALL SELECT 'fact_logistics_events.supplier_id' AS subject, 'supplier' AS target, CAST(supplier_id AS BIGINT) AS key_value FROM fact_logistics_events
  UNION ALL SELECT 'fact_logistics_events.channel_id' AS subject, 'channel' AS target, CAST(channel_id AS BIGINT) AS key_value FROM fact_logistics_events
  UNION ALL SELECT 'fact_logistics_events.date_id_event' AS subject, 'date' AS target, CAST(date_id_event AS BIGINT) AS key_value FROM fact_logistics_events
),
dims AS (
  SELECT 'date' AS target, CAST(Date_ID AS BIGINT) AS k FROM dim_date
  UNION ALL SELECT 'product' AS target, CAST(Product_ID AS BIGINT) AS k FROM dim_product
  UNION ALL SELECT 'store' AS target, CAST(Store_ID AS BIGINT) AS k FROM dim_store
  UNION ALL SELECT 'supplier' AS target, CAST(Supplier_ID AS BIGINT) AS k FROM dim_supplier
  UNION ALL SELECT 'channel' AS target, CAST(Channel_ID AS BIGINT) AS k FROM dim_channel
  UNION ALL SELECT 'currency' AS target, CAST(Currency_ID AS BIGINT) AS k FROM dim_currency
),
usage AS (
  SELECT subject, target, key_value, count(*) AS Fact_Rows,
         NOT EXISTS (SELECT 1 FROM dims d WHERE d.target = keys.target AND d.k = keys.key_value) AS Orphan
  FROM keys WHERE key_value IS NOT NULL
  GROUP BY subject, target, key_value
),
subjects AS (SELECT * FROM (VALUES ('fact_sales.Date_ID'), ('fact_sales.Product_ID'), ('fact_sales.Channel_ID'), ('fact_sales.Store_ID'), ('fact_sales.Currency_ID'), ('fact_returns.Product_ID'), ('fact_returns.Channel_ID'), ('fact_returns.Store_ID'), ('fact_returns.Currency_ID'), ('fact_returns.Date_ID'), ('fact_returns.Date_ID_Return'), ('fact_inventory_snapshot.Date_ID'), ('fact_inventory_snapshot.Product_ID'), ('fact_inventory_snapshot.Store_ID'), ('fact_purchase_orders.Product_ID'), ('fact_purchase_orders.Store_ID'), ('fact_purchase_orders.Supplier_ID'), ('fact_purchase_orders.Currency_ID'), ('fact_purchase_orders.Date_ID_PO'), ('fact_purchase_orders.Date_ID_ExpectedArrival'), ('fact_purchase_orders.Date_ID_ActualArrival'), ('fact_supplier_invoices.Supplier_ID'), ('fact_supplier_invoices.Currency_ID'), ('fact_supplier_invoices.Date_ID_Invoice'), ('fact_supplier_invoices.Date_ID_Due'), ('fact_supplier_invoices.Date_ID_Paid'), ('fact_logistics_events.product_id'), ('fact_logistics_events.from_store_id'), ('fact_logistics_events.to_store_id'), ('fact_logistics_events.supplier_id'), ('fact_logistics_events.channel_id'), ('fact_logistics_events.date_id_event')) t(subject)),
counts AS (
  SELECT s.subject, count(u.key_value) AS n_total, count(*) FILTER (WHERE u.Orphan) AS n_bad,
         list(CAST(u.key_value AS VARCHAR) ORDER BY u.key_value) FILTER (WHERE u.Orphan) AS ex
  FROM subjects s LEFT JOIN usage u ON s.subject = u.subject GROUP BY s.subject
)
SELECT 'keys' AS stage, 'foreign_key' AS "check", subject, n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, 0::BIGINT AS n_null_mismatch,
       CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM counts
