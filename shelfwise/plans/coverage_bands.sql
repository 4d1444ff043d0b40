-- uses: inventory_positions
WITH b AS (
  SELECT *, CASE WHEN NOT coalesce(Stock > 0, false) THEN 'zero'
                 WHEN Sold IS NULL OR Sold = 0 OR Coverage > 180 THEN '>180'
                 WHEN Coverage < 30 THEN '<30' ELSE '30-180' END AS Coverage_Band
  FROM inventory_positions WHERE Active
)
SELECT Coverage_Band, count(*)::BIGINT AS Positions,
       coalesce(sum(Stock) FILTER (WHERE Stock > 0), 0)::DOUBLE AS Stock_Units,
       count(*)::DOUBLE / (SELECT count(*) FROM b) AS Share
FROM b GROUP BY Coverage_Band
