-- Alert rows of the last minute and the aircraft behind them.
WITH t AS (
  SELECT *,
         (latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS in_vietnam,
         vertical_rate < 0 AS is_descending,
         CASE WHEN vertical_rate < 0 THEN -vertical_rate ELSE 0.0 END AS descent_rate
  FROM position_reports
), serving AS (
  SELECT report_id, timezone('UTC', poll_time) AS "timestamp", icao24, callsign, origin_country,
         longitude, latitude, baro_altitude AS altitude, velocity, vertical_rate,
         in_vietnam, is_descending, descent_rate,
         (is_descending AND descent_rate > 5.0 AND baro_altitude > 500.0 AND in_vietnam) AS descent_alert,
         timezone('UTC', to_timestamp(floor(epoch(poll_time) / 30) * 30 + 30)) AS processed_at
  FROM t
), alerts AS (
  SELECT CAST(row_number() OVER (ORDER BY descent_rate DESC, report_id) AS INTEGER) AS rank, *
  FROM serving
  WHERE descent_alert IS TRUE
    AND processed_at BETWEEN TIMESTAMP '2026-03-15 05:59:00' AND TIMESTAMP '2026-03-15 06:00:00'
)
SELECT count(*) AS alert_rows, count(DISTINCT icao24) AS alert_aircraft FROM alerts
