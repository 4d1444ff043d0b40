-- Movements reported two or more days after they happened, per event month.
WITH e AS (
  SELECT CAST(c.Year AS VARCHAR) || lpad(CAST(c.MonthNumber AS VARCHAR), 2, '0') AS YearMonth,
         (CAST(f.recorded_at AS DATE) - c.Date) AS Lag
  FROM fact_logistics_events f JOIN dim_date c ON f.date_id_event = c.Date_ID
  WHERE c.Date IS NOT NULL
)
SELECT YearMonth, count(*)::BIGINT AS Events, count(*) FILTER (WHERE Lag >= 2)::BIGINT AS Late_Reported,
       (count(*) FILTER (WHERE Lag >= 2))::DOUBLE / count(*) AS Late_Reported_Share, max(Lag)::INTEGER AS Max_Lag_Days
FROM e GROUP BY YearMonth
