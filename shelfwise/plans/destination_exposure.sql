-- uses: logistics_events_typed
WITH g AS (
  SELECT c.Year::INTEGER AS Year, t.to_store_id, count(*)::BIGINT AS Late_Events,
         coalesce(sum(t.units_moved), 0)::DOUBLE AS Late_Units
  FROM logistics_events_typed t LEFT JOIN dim_date c ON t.date_id_event = c.Date_ID
  WHERE t.Late_Flag = 1 GROUP BY c.Year, t.to_store_id
)
SELECT g.Year, g.to_store_id, s.Store_Type, g.Late_Events, g.Late_Units,
       CASE WHEN sum(g.Late_Units) OVER (PARTITION BY g.Year) = 0 THEN NULL
            ELSE g.Late_Units / sum(g.Late_Units) OVER (PARTITION BY g.Year) END AS Late_Units_Share
FROM g LEFT JOIN dim_store s ON g.to_store_id = s.Store_ID
