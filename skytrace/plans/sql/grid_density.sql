-- Hourly reports and distinct aircraft per one-degree map cell (south-west corner).
SELECT CAST(timezone('UTC', poll_time) AS DATE) AS analysis_date,
       CAST(hour(timezone('UTC', poll_time)) AS INTEGER) AS hour,
       floor(latitude / 1.0) * 1.0 AS cell_lat, floor(longitude / 1.0) * 1.0 AS cell_lon,
       count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM position_reports
WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3, 4
