-- Seconds each aircraft spends inside the monitored box per UTC day (consecutive inside pairs <= 300 s apart).
WITH t AS (
  SELECT icao24, report_id, poll_time,
         (latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS inside
  FROM position_reports WHERE icao24 IS NOT NULL
), p AS (
  SELECT *, lag(inside) OVER w AS prev_inside, epoch(poll_time) - epoch(lag(poll_time) OVER w) AS secs
  FROM t WHERE inside IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY poll_time, report_id)
)
SELECT CAST(timezone('UTC', poll_time) AS DATE) AS analysis_date, icao24,
       CAST(sum(floor(secs)) AS BIGINT) AS seconds_inside, count(*) AS pairs
FROM p
WHERE inside AND prev_inside IS TRUE AND secs > 0 AND secs <= 300
GROUP BY 1, 2
