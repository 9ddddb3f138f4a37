-- uses: silver
-- runtime: silver_loaded_at
SELECT * FROM silver_incidents
