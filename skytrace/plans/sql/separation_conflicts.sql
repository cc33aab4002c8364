-- Encounters of two airborne aircraft closer than 9300 m and 300 m of altitude, over polls at most 300 s apart.
WITH r AS (
  SELECT DISTINCT poll_time, lower(icao24) AS id, radians(latitude) AS lat, radians(longitude) AS lon, baro_altitude AS alt
  FROM position_reports
  WHERE icao24 IS NOT NULL AND baro_altitude IS NOT NULL AND NOT on_ground AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), d AS (
  SELECT a.id AS aircraft_a, b.id AS aircraft_b, a.poll_time, abs(a.alt - b.alt) AS gap,
         2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance
  FROM r a JOIN r b ON a.poll_time = b.poll_time AND a.id < b.id AND abs(a.alt - b.alt) < 300
), c AS (
  SELECT aircraft_a, aircraft_b, poll_time, min(distance) AS distance, min(gap) AS gap
  FROM d WHERE distance < 9300 GROUP BY ALL
), g AS (
  SELECT *, lag(poll_time) OVER (PARTITION BY aircraft_a, aircraft_b ORDER BY poll_time) AS prev FROM c
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR poll_time - prev > INTERVAL 300 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY aircraft_a, aircraft_b ORDER BY poll_time ROWS UNBOUNDED PRECEDING) AS encounter
  FROM g
)
SELECT aircraft_a, aircraft_b, timezone('UTC', min(poll_time)) AS encounter_start, timezone('UTC', max(poll_time)) AS encounter_end,
       count(*) AS polls, min(distance) AS min_distance, min(gap) AS min_altitude_gap
FROM s GROUP BY aircraft_a, aircraft_b, encounter
