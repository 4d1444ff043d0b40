-- The DC-to-store lanes.
-- uses: dc_flows_mart
SELECT * FROM dc_flows_mart WHERE Flow_Type = 'DC_to_Store'
