-- Bridge grains in both the mart and the rebuild, only the mart, or only the rebuild.
-- uses: bridge_mart, bridge_rebuild
WITH m AS (SELECT DISTINCT Product_ID, Store_ID, YearMonth, true AS in_m FROM bridge_mart),
r AS (SELECT DISTINCT Product_ID, Store_ID, YearMonth, true AS in_r FROM bridge_rebuild),
u AS (
  SELECT CASE WHEN m.in_m THEN m.Product_ID ELSE r.Product_ID END AS Product_ID,
         CASE WHEN m.in_m THEN m.Store_ID ELSE r.Store_ID END AS Store_ID,
         CASE WHEN m.in_m THEN m.YearMonth ELSE r.YearMonth END AS YearMonth,
         CASE WHEN m.in_m AND r.in_r THEN 'both' WHEN m.in_m THEN 'mart_only' ELSE 'raw_only' END AS subject
  FROM m FULL OUTER JOIN r ON m.Product_ID IS NOT DISTINCT FROM r.Product_ID AND m.Store_ID IS NOT DISTINCT FROM r.Store_ID
                          AND m.YearMonth IS NOT DISTINCT FROM r.YearMonth
),
classes AS (SELECT * FROM (VALUES ('both'), ('mart_only'), ('raw_only')) t(subject)),
c AS (
  SELECT k.subject, count(u.subject) AS n_bad,
         list(coalesce(CAST(u.Product_ID AS VARCHAR), 'null') || '|' || coalesce(CAST(u.Store_ID AS VARCHAR), 'null')
              || '|' || coalesce(u.YearMonth, 'null')
              ORDER BY u.Product_ID NULLS FIRST, u.Store_ID NULLS FIRST, u.YearMonth NULLS FIRST)
              FILTER (WHERE u.subject IS NOT NULL AND u.subject <> 'both') AS ex
  FROM classes k LEFT JOIN u ON k.subject = u.subject GROUP BY k.subject
)
SELECT 'bridge' AS stage, 'key_coverage' AS "check", subject, (SELECT count(*) FROM u)::BIGINT AS n_total,
       n_bad::BIGINT AS n_bad,
       CASE WHEN (SELECT count(*) FROM u) = 0 THEN NULL ELSE n_bad / (SELECT count(*) FROM u) END AS share_bad,
       0::BIGINT AS n_null_mismatch, 'INFO' AS status, coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM c
