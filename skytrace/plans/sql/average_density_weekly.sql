-- Mean number of a country's aircraft per poll, per Monday-based week, over all polls of the week.
WITH r AS (
  SELECT poll_time, CAST(date_trunc('week', CAST(timezone('UTC', poll_time) AS DATE)) AS DATE) AS week_start,
         icao24, origin_country
  FROM position_reports
), p AS (
  SELECT week_start, count(DISTINCT poll_time) AS polls FROM r GROUP BY 1
), a AS (
  SELECT week_start, origin_country, count(DISTINCT (poll_time, icao24)) AS aircraft_polls
  FROM r WHERE icao24 IS NOT NULL GROUP BY 1, 2
)
SELECT a.week_start, origin_country, aircraft_polls, polls, aircraft_polls / polls AS avg_aircraft
FROM a JOIN p USING (week_start)
