-- uses: counted_po_lines
SELECT Year, count(*)::BIGINT AS PO_Lines, sum(Ordered) AS Ordered_Units, sum(Received) AS Received_Units,
       CASE WHEN sum(Ordered) = 0 THEN NULL ELSE sum(Received) / sum(Ordered) END AS Fill_Rate,
       sum(Underfill) AS Underfilled_Units, count(*) FILTER (WHERE Received < Ordered)::BIGINT AS Short_Lines,
       (count(*) FILTER (WHERE Received < Ordered))::DOUBLE / count(*) AS Short_Line_Share
FROM counted_po_lines GROUP BY Year
