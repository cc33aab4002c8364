-- Per origin country, over all dates together: distinct aircraft and position reports.
SELECT origin_country, count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_positions
FROM position_reports WHERE icao24 IS NOT NULL GROUP BY 1
