-- Per Monday-based week and origin country: distinct aircraft and report rows.
SELECT CAST(date_trunc('week', CAST(timezone('UTC', poll_time) AS DATE)) AS DATE) AS week_start, origin_country,
       count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_positions
FROM position_reports
WHERE icao24 IS NOT NULL
GROUP BY 1, 2
