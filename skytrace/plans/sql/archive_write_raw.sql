-- Non-empty API payloads stored under their UTC hour key; on a key clash the later capture, then larger poll id, wins.
WITH kept AS (
  SELECT poll_id, fetched_at, payload, strftime(timezone('UTC', fetched_at), '%Y/%m/%d/%H/flights_%M%S.json') AS object_key
  FROM poll_captures
  WHERE http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND json_type(payload, '$.states') = 'ARRAY' AND json_array_length(payload, '$.states') >= 1
)
SELECT object_key, poll_id, payload AS body
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, poll_id DESC) AS rn FROM kept)
WHERE rn = 1
