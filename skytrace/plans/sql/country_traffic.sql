-- Per UTC date and origin country: distinct aircraft and report rows.
SELECT CAST(timezone('UTC', poll_time) AS DATE) AS analysis_date, origin_country,
       count(DISTINCT icao24) AS unique_flights, count(*) AS total_positions
FROM position_reports
WHERE icao24 IS NOT NULL
GROUP BY 1, 2
