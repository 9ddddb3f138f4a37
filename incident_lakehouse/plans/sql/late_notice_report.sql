SELECT n.message_id, n.file_name, CAST(l.modification_time AS TIMESTAMP) AS modification_time,
  CAST(n.publish_time AS TIMESTAMP) AS publish_time,
  CAST(floor((epoch_us(n.publish_time) - epoch_us(l.modification_time)) / 1000000) AS BIGINT) AS delay_seconds,
  n.deliveries
FROM (
  SELECT message_id, MIN(file_name) AS file_name, MIN(publish_time) AS publish_time, COUNT(*) AS deliveries
  FROM (SELECT message_id, publish_time,
          CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.name') = 'VARCHAR'
            AND length(json_extract_string(payload, '$.name')) > 0 THEN json_extract_string(payload, '$.name') END AS file_name
        FROM file_notices)
  GROUP BY message_id
) n
JOIN landed_files l ON n.file_name = l.path
WHERE epoch_us(n.publish_time) - epoch_us(l.modification_time) > 3600000000
