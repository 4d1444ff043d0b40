-- Rows whose stock equation does not close; a missing operand is a mismatch.
-- uses: inventory_mart
WITH f AS (
  SELECT Date_ID, Product_ID, Store_ID,
         (Stock_Begin IS NULL OR Units_Sold IS NULL OR Units_Replenished IS NULL OR Units_Returned_Resellable IS NULL
          OR Units_Shrinkage IS NULL OR Stock_End IS NULL) AS null_op,
         coalesce(round_even(Stock_Begin - Units_Sold + Units_Replenished + Units_Returned_Resellable
                             - Units_Shrinkage - Stock_End, 6) <> 0, true) AS bad
  FROM inventory_mart
),
c AS (
  SELECT count(*) AS n_total, count(*) FILTER (WHERE bad) AS n_bad, count(*) FILTER (WHERE bad AND null_op) AS n_null,
         list(CAST(Date_ID AS VARCHAR) || '|' || CAST(Product_ID AS VARCHAR) || '|' || CAST(Store_ID AS VARCHAR)
              ORDER BY Date_ID, Product_ID, Store_ID) FILTER (WHERE bad) AS ex
  FROM f
)
SELECT 'inventory' AS stage, 'stock_balance' AS "check", 'inventory_mart' AS subject,
       n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, n_null::BIGINT AS n_null_mismatch,
       CASE WHEN n_total > 0 AND n_bad / n_total > 0.03 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM c
