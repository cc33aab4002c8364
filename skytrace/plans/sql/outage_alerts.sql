-- Runs of failed polls up to the next success, and silences of the topic of more than five minutes up to 2026-03-16 06:00 UTC.
WITH p AS (
  SELECT fetched_at, poll_id, coalesce(http_status = 200, false) AS ok,
         row_number() OVER (ORDER BY fetched_at, poll_id) AS n
  FROM poll_captures
), f AS (
  SELECT *, n - row_number() OVER (ORDER BY n) AS run FROM p WHERE NOT ok
), r AS (
  SELECT min(fetched_at) AS outage_start, arg_min(poll_id, n) AS first_poll_id, max(n) AS last_n, count(*) AS failed_polls
  FROM f GROUP BY run
), k AS (
  SELECT kafka_ts, lead(kafka_ts) OVER (ORDER BY kafka_ts) AS next_ts FROM (SELECT DISTINCT kafka_ts FROM live_messages)
)
SELECT 'api' AS component, timezone('UTC', outage_start) AS outage_start, first_poll_id,
       timezone('UTC', p.fetched_at) AS outage_end, failed_polls
FROM r LEFT JOIN p ON p.n = r.last_n + 1
UNION ALL
SELECT 'topic', timezone('UTC', kafka_ts), NULL, timezone('UTC', next_ts), NULL
FROM k WHERE coalesce(next_ts, TIMESTAMPTZ '2026-03-16 06:00:00+00') - kafka_ts > INTERVAL 5 MINUTE
