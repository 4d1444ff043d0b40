-- Snapshot rows against inventory mart rows.
-- uses: inventory_mart
WITH c AS (SELECT (SELECT count(*) FROM fact_inventory_snapshot) AS n_total,
                  abs((SELECT count(*) FROM fact_inventory_snapshot) - (SELECT count(*) FROM inventory_mart)) AS n_bad)
SELECT 'inventory' AS stage, 'row_count' AS "check", 'fact_inventory_snapshot vs inventory_mart' AS subject,
       n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, 0::BIGINT AS n_null_mismatch,
       CASE WHEN n_bad = 0 THEN 'PASS' ELSE 'FAIL' END AS status, []::VARCHAR[] AS examples
FROM c
