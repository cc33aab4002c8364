-- Hourly audit of captured polls: attempts, failures, empty polls, states fetched and kept.
WITH p AS (
  SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start,
         coalesce(http_status = 200, false) AS ok,
         CASE WHEN http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
                   AND json_type(payload, '$.states') = 'ARRAY'
              THEN CAST(json_extract(payload, '$.states') AS JSON[]) END AS states
  FROM poll_captures
)
SELECT hour_start, count(*) AS polls,
       count(*) FILTER (WHERE NOT ok) AS failed_polls,
       count(*) FILTER (WHERE ok AND coalesce(len(states), 0) = 0) AS empty_polls,
       CAST(coalesce(sum(len(states)), 0) AS BIGINT) AS states_fetched,
       CAST(coalesce(sum(len(list_filter(states, lambda x: CASE WHEN json_type(x) = 'ARRAY' THEN json_array_length(x) >= 17 ELSE false END))), 0) AS BIGINT) AS states_kept
FROM p GROUP BY hour_start
