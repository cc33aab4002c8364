-- Latest report with both coordinates per aircraft (ties: time_position, NULL lowest, then report_id).
SELECT icao24, report_id, timezone('UTC', poll_time) AS poll_time, callsign, latitude, longitude,
       baro_altitude, velocity, true_track
FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24
                               ORDER BY poll_time DESC, time_position DESC NULLS LAST, report_id DESC) AS rn
  FROM position_reports
  WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
WHERE rn = 1
