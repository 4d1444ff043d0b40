-- Lane mart by flow type; means are unweighted over lanes.
-- uses: dc_flows_mart
SELECT Flow_Type, sum(Events_Count)::BIGINT AS Events, sum(Units_Moved_Total)::DOUBLE AS Units_Moved,
       avg(Late_Share)::DOUBLE AS Late_Share_Avg, sum(Damage_Loss_Total)::DOUBLE AS Damage_Loss_Total,
       avg(Transit_Days_Avg)::DOUBLE AS Transit_Days_Avg
FROM dc_flows_mart GROUP BY Flow_Type
