-- Runs of consecutive alerting reports of one aircraft, at most 300 s apart.
WITH t AS (
  SELECT icao24, report_id, poll_time, baro_altitude,
         CASE WHEN vertical_rate < 0 THEN -vertical_rate ELSE 0.0 END AS descent_rate,
         coalesce(vertical_rate < 0 AND -vertical_rate > 5.0 AND baro_altitude > 500.0
                  AND latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5, false) AS a
  FROM position_reports WHERE icao24 IS NOT NULL
), p AS (
  SELECT *, lag(a) OVER w AS pa, lag(poll_time) OVER w AS pt
  FROM t WINDOW w AS (PARTITION BY icao24 ORDER BY poll_time, report_id)
), s AS (
  SELECT *, CASE WHEN a AND NOT coalesce(coalesce(pa, false) AND epoch(poll_time) - epoch(pt) <= 300, false)
                 THEN 1 ELSE 0 END AS st
  FROM p
), e AS (
  SELECT *, sum(st) OVER (PARTITION BY icao24 ORDER BY poll_time, report_id ROWS UNBOUNDED PRECEDING) AS eid FROM s
)
SELECT min(report_id) FILTER (WHERE st = 1) AS first_report_id, icao24,
       timezone('UTC', min(poll_time)) AS episode_start, timezone('UTC', max(poll_time)) AS episode_end,
       count(*) AS reports, max(descent_rate) AS max_descent_rate, min(baro_altitude) AS min_altitude
FROM e WHERE a GROUP BY icao24, eid
