-- uses: counted_po_lines
WITH s AS (SELECT Year, Supplier_ID, sum(Underfill) AS Underfilled_Units FROM counted_po_lines GROUP BY Year, Supplier_ID),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Year ORDER BY Underfilled_Units DESC, Supplier_ID) AS Rank,
         sum(Underfilled_Units) OVER (PARTITION BY Year) AS Total,
         sum(Underfilled_Units) OVER (PARTITION BY Year ORDER BY Underfilled_Units DESC, Supplier_ID
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Cum
  FROM s
)
SELECT Year, Supplier_ID, Rank::INTEGER AS Rank, Underfilled_Units,
       CASE WHEN Total = 0 THEN NULL ELSE Underfilled_Units / Total END AS Share,
       CASE WHEN Total = 0 THEN NULL ELSE Cum / Total END AS Cumulative_Share
FROM r
