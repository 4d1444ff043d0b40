-- uses: inventory_positions
SELECT YearMonth, count(*) FILTER (WHERE Active)::BIGINT AS Active_Positions,
       count(*) FILTER (WHERE Low_Coverage)::BIGINT AS Low_Coverage_Positions,
       (count(*) FILTER (WHERE Low_Coverage))::DOUBLE / count(*) FILTER (WHERE Active) AS Low_Coverage_Share
FROM inventory_positions GROUP BY YearMonth HAVING count(*) FILTER (WHERE Active) > 0
