-- uses: logistics_events_typed
SELECT c.Year::INTEGER AS Year, t.Flow_Type, count(*)::BIGINT AS Events, count(t.transit_days_actual)::BIGINT AS Transit_Events,
       avg(t.transit_days_actual) AS Transit_Days_Avg, avg(t.transit_days_planned) AS Planned_Days_Avg
FROM logistics_events_typed t LEFT JOIN dim_date c ON t.date_id_event = c.Date_ID
GROUP BY c.Year, t.Flow_Type
