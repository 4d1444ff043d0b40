-- The logistics feed typed: numbers parsed from text, flag normalised, month and flow type attached.
WITH cal AS (
  SELECT Date_ID, Year, CAST(Year AS VARCHAR) || lpad(CAST(MonthNumber AS VARCHAR), 2, '0') AS YearMonth FROM dim_date
),
st AS (
  SELECT Store_ID, CASE WHEN lower(CAST(Is_Store AS VARCHAR)) LIKE '%nan' THEN NULL ELSE Is_Store END AS Is_Store,
         CASE WHEN lower(CAST(Is_DC AS VARCHAR)) LIKE '%nan' THEN NULL ELSE Is_DC END AS Is_DC
  FROM dim_store
),
ev AS (
  SELECT e.*, c.YearMonth, c.Year,
         fs.Is_Store AS f_store, fs.Is_DC AS f_dc, ts.Is_Store AS t_store, ts.Is_DC AS t_dc,
         lower(regexp_replace(e.is_late, '^\s+|\s+$', '', 'g')) AS late_token
  FROM fact_logistics_events e
  LEFT JOIN cal c ON e.date_id_event = c.Date_ID
  LEFT JOIN st fs ON e.from_store_id = fs.Store_ID
  LEFT JOIN st ts ON e.to_store_id = ts.Store_ID
)
SELECT event_id, date_id_event, YearMonth, from_store_id, to_store_id,
       CASE WHEN from_store_id IS NULL AND t_dc = 1 THEN 'Supplier_to_DC'
            WHEN f_dc = 1 AND t_store = 1 THEN 'DC_to_Store'
            WHEN f_store = 1 AND t_dc = 1 THEN 'Store_to_DC'
            WHEN f_store = 1 AND t_store = 1 THEN 'Store_to_Store'
            ELSE 'Other' END AS Flow_Type,
       product_id, supplier_id,
       CASE WHEN regexp_full_match(regexp_replace(units_moved, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(units_moved, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS units_moved,
       CASE WHEN regexp_full_match(regexp_replace(units_planned, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(units_planned, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS units_planned,
       CASE WHEN regexp_full_match(regexp_replace(units_damaged, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(units_damaged, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS units_damaged,
       CASE WHEN regexp_full_match(regexp_replace(transit_days_actual, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(transit_days_actual, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS transit_days_actual,
       CASE WHEN regexp_full_match(regexp_replace(transit_days_planned, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(transit_days_planned, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS transit_days_planned,
       CASE WHEN late_token IN ('1', 'true', 'y', 'yes') THEN 1 WHEN late_token IN ('0', 'false', 'n', 'no') THEN 0 END::INTEGER AS Late_Flag,
       recorded_at
FROM ev
