-- Calendar months with computed label, day span and stored-label agreement.
SELECT Year::INTEGER AS Year, MonthNumber::INTEGER AS MonthNumber,
       CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth,
       count(*)::BIGINT AS Days, min(Date) AS First_Date, max(Date) AS Last_Date,
       bool_and(coalesce(YearMonth = CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0'), false)) AS Stored_Agrees
FROM dim_date WHERE Year IS NOT NULL AND MonthNumber IS NOT NULL
GROUP BY Year, MonthNumber
