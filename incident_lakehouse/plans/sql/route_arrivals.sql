SELECT file_name, CASE WHEN contains(file_name, 'incidents_master') THEN 'incidents_master'
  WHEN contains(file_name, 'financial_impact') THEN 'financial_impact' WHEN contains(file_name, 'market_impact') THEN 'market_impact' END AS target_table,
  COUNT(*) AS notices, CAST(MIN(publish_time) AS TIMESTAMP) AS first_publish_time
FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.name') = 'VARCHAR'
        AND length(json_extract_string(payload, '$.name')) > 0 THEN json_extract_string(payload, '$.name') END AS file_name FROM file_notices)
WHERE file_name IS NOT NULL GROUP BY file_name
