-- One records-envelope object per poll with decoded states, under its UTC hour key; later capture, then larger poll id, wins.
WITH p AS (
  SELECT poll_id, fetched_at, strftime(timezone('UTC', fetched_at), '%Y/%m/%d/%H/flights_%M%S.json') AS object_key,
         len(list_filter(CAST(json_extract(payload, '$.states') AS JSON[]),
                         lambda x: CASE WHEN json_type(x) = 'ARRAY' THEN json_array_length(x) >= 17 ELSE false END)) AS n_states
  FROM poll_captures
  WHERE http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AND json_type(payload, '$.states') = 'ARRAY'
)
SELECT object_key, poll_id, CAST(n_states AS INTEGER) AS n_states
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, poll_id DESC) AS rn
      FROM p WHERE n_states > 0)
WHERE rn = 1
