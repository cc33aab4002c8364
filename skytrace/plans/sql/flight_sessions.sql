-- Flights per aircraft, split at silences of more than 1800 s.
WITH r AS (
  SELECT icao24, poll_time, report_id, baro_altitude,
         lag(poll_time) OVER (PARTITION BY icao24 ORDER BY poll_time, report_id) AS prev
  FROM position_reports WHERE icao24 IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(poll_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY icao24 ORDER BY poll_time, report_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT icao24, timezone('UTC', min(poll_time)) AS flight_start, timezone('UTC', max(poll_time)) AS flight_end,
       count(*) AS reports, max(baro_altitude) AS max_altitude
FROM s GROUP BY icao24, sid
