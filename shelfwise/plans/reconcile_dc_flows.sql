-- Lane mart rows against the audit aggregates (an unknown late flag counts as on time).
-- uses: logistics_events_typed, dc_flows_mart
WITH audit AS (
  SELECT YearMonth, from_store_id, to_store_id, Flow_Type, count(event_id) AS Events_Count,
         coalesce(sum(units_moved), 0) AS Units_Moved_Total, coalesce(sum(units_damaged), 0) AS Damage_Loss_Total,
         avg(transit_days_actual) AS Transit_Days_Avg, avg(CASE WHEN Late_Flag = 1 THEN 1 ELSE 0 END) AS Late_Share
  FROM logistics_events_typed GROUP BY YearMonth, from_store_id, to_store_id, Flow_Type
),
rows AS (
  SELECT d.YearMonth, d.from_store_id, d.to_store_id, d.Flow_Type, d.Events_Count AS m_Events_Count, d.Units_Moved_Total AS m_Units_Moved_Total, d.Damage_Loss_Total AS m_Damage_Loss_Total, d.Transit_Days_Avg AS m_Transit_Days_Avg, d.Late_Share AS m_Late_Share,
         a.Events_Count AS r_Events_Count, a.Units_Moved_Total AS r_Units_Moved_Total, a.Damage_Loss_Total AS r_Damage_Loss_Total, a.Transit_Days_Avg AS r_Transit_Days_Avg, a.Late_Share AS r_Late_Share
  FROM dc_flows_mart d LEFT JOIN audit a ON d.YearMonth IS NOT DISTINCT FROM a.YearMonth AND d.from_store_id IS NOT DISTINCT FROM a.from_store_id AND d.to_store_id IS NOT DISTINCT FROM a.to_store_id AND d.Flow_Type IS NOT DISTINCT FROM a.Flow_Type
),
flags AS (
  SELECT YearMonth, from_store_id, to_store_id, Flow_Type, 'dc:Events_Count' AS subject, CAST(m_Events_Count AS DOUBLE) AS m, CAST(r_Events_Count AS DOUBLE) AS r FROM rows
  UNION ALL SELECT YearMonth, from_store_id, to_store_id, Flow_Type, 'dc:Units_Moved_Total' AS subject, CAST(m_Units_Moved_Total AS DOUBLE) AS m, CAST(r_Units_Moved_Total AS DOUBLE) AS r FROM rows
  UNION ALL SELECT YearMonth, from_store_id, to_store_id, Flow_Type, 'dc:Damage_Loss_Total' AS subject, CAST(m_Damage_Loss_Total AS DOUBLE) AS m, CAST(r_Damage_Loss_Total AS DOUBLE) AS r FROM rows
  UNION ALL SELECT YearMonth, from_store_id, to_store_id, Flow_Type, 'dc:Transit_Days_Avg' AS subject, CAST(m_Transit_Days_Avg AS DOUBLE) AS m, CAST(r_Transit_Days_Avg AS DOUBLE) AS r FROM rows
  UNION ALL SELECT YearMonth, from_store_id, to_store_id, Flow_Type, 'dc:Late_Share' AS subject, CAST(m_Late_Share AS DOUBLE) AS m, CAST(r_Late_Share AS DOUBLE) AS r FROM rows
),
subjects AS (SELECT * FROM (VALUES ('dc:Events_Count'), ('dc:Units_Moved_Total'), ('dc:Damage_Loss_Total'), ('dc:Transit_Days_Avg'), ('dc:Late_Share')) t(subject)),
c AS (
  SELECT s.subject, count(f.subject) AS n_total, count(*) FILTER (WHERE abs(f.m - f.r) > 1e-6) AS n_bad,
         count(*) FILTER (WHERE (f.m IS NULL) <> (f.r IS NULL)) AS n_null,
         list(coalesce(CAST(f.YearMonth AS VARCHAR), 'null') || '|' || coalesce(CAST(f.from_store_id AS VARCHAR), 'null') || '|' || coalesce(CAST(f.to_store_id AS VARCHAR), 'null') || '|' || coalesce(CAST(f.Flow_Type AS VARCHAR), 'null') ORDER BY f.YearMonth NULLS FIRST, f.from_store_id NULLS FIRST, f.to_store_id NULLS FIRST, f.Flow_Type NULLS FIRST) FILTER (WHERE abs(f.m - f.r) > 1e-6) AS ex
  FROM subjects s LEFT JOIN flags f ON s.subject = f.subject GROUP BY s.subject
)
SELECT 'dc_flows' AS stage, 'metric_diff' AS "check", subject, n_total::BIGINT AS n_total, n_bad::BIGINT AS n_bad,
       CASE WHEN n_total = 0 THEN NULL ELSE n_bad / n_total END AS share_bad, n_null::BIGINT AS n_null_mismatch,
       CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_slice(ex, 1, 10), []::VARCHAR[]) AS examples
FROM c
