-- Penalty per late, invoiced PO line by delay tier.
WITH delays AS (
    SELECT Supplier_ID, PO_ID, PO_Line_ID, max(date_diff('day', e."Date", a."Date")) AS Delay_Days
    FROM fact_purchase_orders
    LEFT JOIN dim_date a ON a.Date_ID = Date_ID_ActualArrival
    LEFT JOIN dim_date e ON e.Date_ID = Date_ID_ExpectedArrival
    GROUP BY ALL),
line_values AS (
    SELECT Supplier_ID, PO_ID, PO_Line_ID, sum(Invoiced_Amount)::DECIMAL(28,2) AS Line_Value
    FROM (SELECT DISTINCT * FROM fact_supplier_invoices) GROUP BY ALL),
rated AS (
    SELECT *, CASE WHEN Delay_Days >= 8 THEN 0.10 WHEN Delay_Days >= 4 THEN 0.05 ELSE 0.02 END::DECIMAL(4,2) AS Penalty_Rate
    FROM delays JOIN line_values USING (Supplier_ID, PO_ID, PO_Line_ID)
    WHERE Delay_Days > 0 AND Line_Value > 0)
SELECT Supplier_ID, PO_ID, PO_Line_ID, Delay_Days::INT AS Delay_Days, Line_Value, Penalty_Rate,
       (Line_Value * Penalty_Rate)::DECIMAL(28,4) AS Penalty
FROM rated
