-- State vectors of at least 17 slots, with their position among all elements.
WITH p AS (
  SELECT poll_id, CAST(json_extract(payload, '$.states') AS JSON[]) AS states
  FROM poll_captures
  WHERE http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    AND json_type(payload, '$.states') = 'ARRAY'
), e AS (
  SELECT poll_id, UNNEST(states) AS el, UNNEST(range(len(states))) AS state_index FROM p
)
SELECT poll_id, CAST(state_index AS INTEGER) AS state_index, CAST(json_array_length(el) AS INTEGER) AS slots
FROM e WHERE json_type(el) = 'ARRAY' AND json_array_length(el) >= 17
