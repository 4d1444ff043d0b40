-- The read-back export equals the bridge mart exactly.
-- uses: bridge_mart
SELECT * FROM bridge_mart
