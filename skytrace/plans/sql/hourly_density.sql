-- Per UTC date and hour: report rows, distinct aircraft and reports per second.
SELECT CAST(timezone('UTC', poll_time) AS DATE) AS analysis_date,
       CAST(hour(timezone('UTC', poll_time)) AS INTEGER) AS hour,
       count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft,
       count(*) / 3600.0 AS avg_density
FROM position_reports
WHERE icao24 IS NOT NULL
GROUP BY 1, 2
