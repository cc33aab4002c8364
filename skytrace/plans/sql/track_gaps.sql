-- Stretches of more than 300 s between consecutive distinct report times of one aircraft.
WITH t AS (SELECT DISTINCT icao24, poll_time FROM position_reports WHERE icao24 IS NOT NULL),
p AS (SELECT icao24, poll_time, lag(poll_time) OVER (PARTITION BY icao24 ORDER BY poll_time) AS prev FROM t)
SELECT icao24, timezone('UTC', prev) AS gap_start, timezone('UTC', poll_time) AS gap_end,
       CAST(epoch(poll_time) - epoch(prev) AS BIGINT) AS gap_seconds
FROM p WHERE epoch(poll_time) - epoch(prev) > 300
