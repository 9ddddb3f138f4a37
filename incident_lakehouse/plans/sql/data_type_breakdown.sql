-- uses: silver
SELECT data_type, COUNT(DISTINCT incident_id) AS incidents, COUNT(*) AS rows,
  CAST(SUM(data_compromised_records) AS BIGINT) AS total_records
FROM silver_incidents GROUP BY data_type
