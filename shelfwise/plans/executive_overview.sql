-- uses: capital_trapped, inventory_positions, po_fill_underfill, logistics_events_typed
SELECT 2025 AS Year,
       (SELECT sum(Capital_Trapped) FROM capital_trapped)::DOUBLE AS Capital_Trapped,
       (SELECT CASE WHEN count(*) FILTER (WHERE Active) = 0 THEN NULL
                    ELSE (count(*) FILTER (WHERE Zero_Stock))::DOUBLE / count(*) FILTER (WHERE Active) END
        FROM inventory_positions WHERE YearMonth BETWEEN '202501' AND '202512') AS Zero_Stock_Share,
       (SELECT max(Fill_Rate) FROM po_fill_underfill WHERE Year = 2025) AS PO_Fill_Rate,
       (SELECT CASE WHEN count(t.Late_Flag) = 0 THEN NULL
                    ELSE (count(*) FILTER (WHERE t.Late_Flag = 1))::DOUBLE / count(t.Late_Flag) END
        FROM logistics_events_typed t JOIN dim_date c ON t.date_id_event = c.Date_ID WHERE c.Year = 2025) AS SLA_Breach_Share
