-- Reports inside the wide regional box, bounds inclusive.
SELECT report_id, icao24, timezone('UTC', poll_time) AS poll_time, latitude, longitude
FROM position_reports
WHERE latitude BETWEEN -11.0 AND 29.0 AND longitude BETWEEN 92.0 AND 141.0
