-- uses: logistics_events_typed
WITH dcs AS (SELECT Store_ID FROM dim_store WHERE Is_DC = 1),
ends AS (
  SELECT d.Store_ID AS DC_ID, t.YearMonth, true AS Inbound, t.units_moved, t.Late_Flag
  FROM logistics_events_typed t JOIN dcs d ON t.to_store_id = d.Store_ID
  UNION ALL
  SELECT d.Store_ID, t.YearMonth, false, t.units_moved, t.Late_Flag
  FROM logistics_events_typed t JOIN dcs d ON t.from_store_id = d.Store_ID
)
SELECT DC_ID, YearMonth, count(*) FILTER (WHERE Inbound)::BIGINT AS Inbound_Events,
       coalesce(sum(units_moved) FILTER (WHERE Inbound), 0)::DOUBLE AS Inbound_Units,
       count(*) FILTER (WHERE NOT Inbound)::BIGINT AS Outbound_Events,
       coalesce(sum(units_moved) FILTER (WHERE NOT Inbound), 0)::DOUBLE AS Outbound_Units,
       avg(Late_Flag) AS Late_Share
FROM ends GROUP BY DC_ID, YearMonth
