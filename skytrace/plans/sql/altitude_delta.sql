-- Altitude change and rate since the aircraft's previous report with an altitude.
WITH r AS (
  SELECT report_id, icao24, poll_time, baro_altitude,
         lag(report_id) OVER w AS prev_report_id,
         epoch(poll_time) - epoch(lag(poll_time) OVER w) AS secs,
         baro_altitude - lag(baro_altitude) OVER w AS diff
  FROM position_reports
  WHERE icao24 IS NOT NULL AND baro_altitude IS NOT NULL
  WINDOW w AS (PARTITION BY icao24 ORDER BY poll_time, report_id)
)
SELECT report_id, icao24, timezone('UTC', poll_time) AS poll_time, prev_report_id,
       CAST(floor(secs) AS BIGINT) AS seconds,
       CASE WHEN secs > 0 AND secs <= 300 THEN diff END AS altitude_delta,
       CASE WHEN secs > 0 AND secs <= 300 THEN diff / floor(secs) END AS altitude_rate
FROM r
