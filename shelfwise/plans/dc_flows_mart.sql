-- Movements aggregated by month and lane.
-- uses: logistics_events_typed
SELECT YearMonth, from_store_id, to_store_id, Flow_Type,
       count(event_id)::BIGINT AS Events_Count,
       coalesce(sum(units_moved), 0)::DOUBLE AS Units_Moved_Total,
       avg(Late_Flag)::DOUBLE AS Late_Share,
       coalesce(sum(units_planned), 0)::DOUBLE AS Units_Planned_Total,
       coalesce(sum(units_damaged), 0)::DOUBLE AS Damage_Loss_Total,
       avg(transit_days_actual)::DOUBLE AS Transit_Days_Avg
FROM logistics_events_typed
GROUP BY YearMonth, from_store_id, to_store_id, Flow_Type
