-- Per UTC date and airline (callsign prefix): distinct aircraft and report rows.
WITH t AS (
  SELECT poll_time, icao24,
         NULLIF(regexp_replace(callsign, '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS cs
  FROM position_reports WHERE icao24 IS NOT NULL
)
SELECT CAST(timezone('UTC', poll_time) AS DATE) AS analysis_date,
       CASE WHEN regexp_matches(cs, '^[A-Z]{3}[0-9]') THEN substr(cs, 1, 3) ELSE 'UNKNOWN' END AS airline,
       count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_positions
FROM t GROUP BY 1, 2
