-- Successful polls whose payload is a JSON object with a non-empty states array.
SELECT poll_id, collector, timezone('UTC', fetched_at) AS fetched_at,
       CAST(json_array_length(payload, '$.states') AS INTEGER) AS n_states
FROM poll_captures
WHERE http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  AND json_type(payload, '$.states') = 'ARRAY' AND json_array_length(payload, '$.states') >= 1
