-- uses: logistics_events_typed
SELECT YearMonth, count(*)::BIGINT AS Events, count(Late_Flag)::BIGINT AS Known_Events,
       count(*) FILTER (WHERE Late_Flag = 1)::BIGINT AS Late_Events,
       CASE WHEN count(Late_Flag) = 0 THEN NULL ELSE (count(*) FILTER (WHERE Late_Flag = 1))::DOUBLE / count(Late_Flag) END AS SLA_Breach_Share
FROM logistics_events_typed GROUP BY YearMonth
