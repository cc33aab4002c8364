-- Serving rows: reports replayed as messages processed by the next 30-second trigger.
WITH t AS (
  SELECT *,
         (latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS in_vietnam,
         vertical_rate < 0 AS is_descending,
         CASE WHEN vertical_rate < 0 THEN -vertical_rate ELSE 0.0 END AS descent_rate
  FROM position_reports
)
SELECT report_id, timezone('UTC', poll_time) AS "timestamp", icao24, callsign, origin_country,
       longitude, latitude, baro_altitude AS altitude, velocity, vertical_rate,
       in_vietnam, is_descending, descent_rate,
       (is_descending AND descent_rate > 5.0 AND baro_altitude > 500.0 AND in_vietnam) AS descent_alert,
       timezone('UTC', to_timestamp(floor(epoch(poll_time) / 30) * 30 + 30)) AS processed_at
FROM t
