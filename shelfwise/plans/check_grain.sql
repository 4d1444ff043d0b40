-- Duplicate keys in the marts, the bridge rebuild (the sales grains) and every dimension.
-- uses: inventory_mart, bridge_mart, sales_monthly
WITH g AS (
  SELECT 'inventory_mart' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Date_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(Product_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(Store_ID AS VARCHAR), 'null') ORDER BY Date_ID NULLS FIRST, Product_ID NULLS FIRST, Store_ID NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Date_ID, Product_ID, Store_ID, count(*) AS c FROM inventory_mart GROUP BY Date_ID, Product_ID, Store_ID)
  UNION ALL
  SELECT 'bridge_mart' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Product_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(Store_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(YearMonth AS VARCHAR), 'null') ORDER BY Product_ID NULLS FIRST, Store_ID NULLS FIRST, YearMonth NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Product_ID, Store_ID, YearMonth, count(*) AS c FROM bridge_mart GROUP BY Product_ID, Store_ID, YearMonth)
  UNION ALL
  SELECT 'bridge_rebuild' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Product_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(Store_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(YearMonth AS VARCHAR), 'null') ORDER BY Product_ID NULLS FIRST, Store_ID NULLS FIRST, YearMonth NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Product_ID, Store_ID, YearMonth, count(*) AS c FROM sales_monthly GROUP BY Product_ID, Store_ID, YearMonth)
  UNION ALL
  SELECT 'dim_date' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Date_ID AS VARCHAR), 'null') ORDER BY Date_ID NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Date_ID, count(*) AS c FROM dim_date GROUP BY Date_ID)
  UNION ALL
  SELECT 'dim_product' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Product_ID AS VARCHAR), 'null') ORDER BY Product_ID NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Product_ID, count(*) AS c FROM dim_product GROUP BY Product_ID)
  UNION ALL
  SELECT 'dim_store' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Store_ID AS VARCHAR), 'null') ORDER BY Store_ID NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Store_ID, count(*) AS c FROM dim_store GROUP BY Store_ID)
  UNION ALL
  SELECT 'dim_supplier' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Supplier_ID AS VARCHAR), 'null') ORDER BY Supplier_ID NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Supplier_ID, count(*) AS c FROM dim_supplier GROUP BY Supplier_ID)
  UNION ALL
  SELECT 'dim_channel' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Channel_ID AS VARCHAR), 'null') ORDER BY Channel_ID NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Channel_ID, count(*) AS c FROM dim_channel GROUP BY Channel_ID)
  UNION ALL
  SELECT 'dim_currency' AS subject, coalesce(sum(c), 0) AS n_total, coalesce(sum(c - 1), 0) AS n_bad,
         list(coalesce(CAST(Currency_ID AS VARCHAR), 'null') ORDER BY Currency_ID NULLS FIRST) FILTER (WHERE c > 1) AS ex
  FROM (SELECT Currency_ID, count(*) AS c FROM dim_currency GROUP BY Currency_ID)
)
SELECT 'grain' AS stage, 'duplicate_keys' AS "check", subject, n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, 0::BIGINT AS n_null_mismatch,
       CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM g
