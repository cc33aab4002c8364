-- Mean number of an airline's aircraft per poll, per UTC day, over all polls of the day.
WITH r AS (
  SELECT poll_time, CAST(timezone('UTC', poll_time) AS DATE) AS analysis_date, icao24,
         NULLIF(regexp_replace(callsign, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS cs
  FROM position_reports
), p AS (
  SELECT analysis_date, count(DISTINCT poll_time) AS polls FROM r GROUP BY 1
), a AS (
  SELECT analysis_date,
         CASE WHEN regexp_matches(cs, '^[A-Z]{3}[0-9]') THEN substr(cs, 1, 3) ELSE 'UNKNOWN' END AS airline,
         count(DISTINCT (poll_time, icao24)) AS aircraft_polls
  FROM r WHERE icao24 IS NOT NULL GROUP BY 1, 2
)
SELECT a.analysis_date, airline, aircraft_polls, polls, aircraft_polls / polls AS avg_aircraft
FROM a JOIN p USING (analysis_date)
