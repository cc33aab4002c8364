-- Per Monday-based week and airline: aircraft also seen in the week before, new ones, and those no longer seen.
WITH t AS (
  SELECT CAST(date_trunc('week', timezone('UTC', poll_time)) AS DATE) AS week_start, lower(icao24) AS aircraft,
         NULLIF(regexp_replace(callsign, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS cs
  FROM position_reports WHERE icao24 IS NOT NULL
), fleets AS (
  SELECT DISTINCT week_start, substr(cs, 1, 3) AS airline, aircraft FROM t WHERE regexp_matches(cs, '^[A-Z]{3}[0-9]')
), pairs AS (
  SELECT coalesce(a.week_start, b.week_start + 7) AS week_start, coalesce(a.airline, b.airline) AS airline,
         a.aircraft IS NOT NULL AS now, b.aircraft IS NOT NULL AS before
  FROM fleets a FULL JOIN fleets b ON a.week_start = b.week_start + 7 AND a.airline = b.airline AND a.aircraft = b.aircraft
)
SELECT CAST(week_start AS DATE) AS week_start, airline, count(*) FILTER (now AND before) AS kept,
       count(*) FILTER (now AND NOT before) AS gained, count(*) FILTER (before AND NOT now) AS lost
FROM pairs
WHERE week_start > (SELECT min(week_start) FROM fleets) AND week_start <= (SELECT max(week_start) FROM fleets)
GROUP BY 1, 2
