-- Entries into and exits from the monitored box between consecutive known positions.
WITH t AS (
  SELECT icao24, report_id, poll_time,
         (latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS inside
  FROM position_reports WHERE icao24 IS NOT NULL
), p AS (
  SELECT *, lag(inside) OVER (PARTITION BY icao24 ORDER BY poll_time, report_id) AS prev
  FROM t WHERE inside IS NOT NULL
)
SELECT icao24, report_id, timezone('UTC', poll_time) AS poll_time,
       CASE WHEN inside THEN 'enter' ELSE 'exit' END AS direction
FROM p WHERE prev IS NOT NULL AND inside <> prev
