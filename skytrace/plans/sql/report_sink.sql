-- Country reports stored per UTC date of poll_time (run date = that date); reruns leave one row per key.
SELECT CAST(timezone('UTC', poll_time) AS DATE) AS run_date, origin_country,
       count(DISTINCT icao24) AS unique_flights, count(*) AS total_positions
FROM position_reports
WHERE icao24 IS NOT NULL
GROUP BY 1, 2
