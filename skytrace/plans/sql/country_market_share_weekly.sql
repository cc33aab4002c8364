-- Each origin country's share of distinct flights per Monday-based week.
WITH r AS (
  SELECT CAST(timezone('UTC', poll_time) AS DATE) AS d, icao24, origin_country,
         NULLIF(regexp_replace(callsign, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS cs
  FROM position_reports
), f AS (
  SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS week_start, d, icao24, cs, origin_country
  FROM r WHERE icao24 IS NOT NULL AND cs IS NOT NULL
), tot AS (
  SELECT week_start, count(*) AS total_flights
  FROM (SELECT DISTINCT week_start, d, icao24, cs FROM f) GROUP BY 1
)
SELECT f.week_start, origin_country, count(*) AS flights, tot.total_flights,
       count(*) / tot.total_flights AS share
FROM f JOIN tot USING (week_start)
GROUP BY f.week_start, origin_country, tot.total_flights
