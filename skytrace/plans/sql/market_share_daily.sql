-- Each airline's share of the day's distinct flights (date, aircraft, callsign).
WITH f AS (
  SELECT DISTINCT CAST(timezone('UTC', poll_time) AS DATE) AS analysis_date, icao24,
         NULLIF(regexp_replace(callsign, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS cs
  FROM position_reports
), g AS (
  SELECT analysis_date,
         CASE WHEN regexp_matches(cs, '^[A-Z]{3}[0-9]') THEN substr(cs, 1, 3) ELSE 'UNKNOWN' END AS airline,
         count(*) AS flights
  FROM f WHERE icao24 IS NOT NULL AND cs IS NOT NULL GROUP BY 1, 2
)
SELECT analysis_date, airline, flights,
       CAST(sum(flights) OVER (PARTITION BY analysis_date) AS BIGINT) AS total_flights,
       flights / sum(flights) OVER (PARTITION BY analysis_date) AS share
FROM g
