-- Feed health per five-minute window of fetched_at.
WITH w AS (
  SELECT *, to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS ws,
         row_number() OVER (PARTITION BY floor(epoch(fetched_at) / 300) ORDER BY fetched_at DESC, poll_id DESC) AS rn
  FROM poll_captures
)
SELECT timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 5 MINUTE) AS window_end,
       count(*) AS polls, count(*) FILTER (WHERE http_status = 200) AS healthy,
       count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       count(*) FILTER (WHERE http_status IS NULL OR http_status NOT IN (200, 429)) AS failed,
       max(http_status) FILTER (WHERE rn = 1) AS last_status,
       coalesce(bool_or(rn = 1 AND http_status = 200), false) AS healthy_now
FROM w GROUP BY ws
