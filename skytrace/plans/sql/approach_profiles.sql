-- Every report of every descent episode: its episode's first report, seconds since the episode began, altitude and rate.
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
), firsts AS (
  SELECT icao24, eid, report_id AS first_report_id, poll_time AS start_time FROM e WHERE a AND st = 1
)
SELECT f.first_report_id, e.report_id, e.icao24, timezone('UTC', e.poll_time) AS poll_time,
       CAST(floor(epoch(e.poll_time) - epoch(f.start_time)) AS BIGINT) AS seconds_from_start,
       e.baro_altitude, e.descent_rate
FROM e JOIN firsts f USING (icao24, eid)
WHERE e.a
