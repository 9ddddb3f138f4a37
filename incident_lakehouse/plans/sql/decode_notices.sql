SELECT message_id, CAST(publish_time AS TIMESTAMP) AS publish_time, delivery_attempt,
  CASE WHEN ok THEN name END AS file_name,
  CASE WHEN NOT is_object THEN 'invalid_json' WHEN NOT ok THEN 'missing_name' END AS error
FROM (SELECT *, is_object AND COALESCE(json_type(payload, '$.name') = 'VARCHAR', false)
             AND COALESCE(length(json_extract_string(payload, '$.name')) > 0, false) AS ok,
        json_extract_string(payload, '$.name') AS name
      FROM (SELECT *, COALESCE(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_object FROM file_notices))
