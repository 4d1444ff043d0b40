-- uses: inventory_positions
SELECT YearMonth, count(*)::BIGINT AS Positions, coalesce(sum(Stock), 0)::DOUBLE AS Stock_End_Total
FROM inventory_positions GROUP BY YearMonth
