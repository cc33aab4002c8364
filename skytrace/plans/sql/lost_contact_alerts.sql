-- Aircraft flying inside the monitored box whose next message came more than 300 s later, or not up to the end.
WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM live_messages
), p AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value, lower(json_extract_string(value, '$.icao24')) AS icao24,
         json_extract_string(value, '$.timestamp') AS ts, json_extract_string(value, '$.callsign') AS callsign,
         TRY_CAST(json_extract(value, '$.on_ground') AS BOOLEAN) AS on_ground,
         TRY_CAST(json_extract(value, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract(value, '$.longitude') AS DOUBLE) AS longitude,
         TRY_CAST(json_extract(value, '$.baro_altitude') AS DOUBLE) AS altitude
  FROM (SELECT * REPLACE (CASE WHEN json_valid(value) THEN value END AS value) FROM m)
  WHERE json_type(value) = 'OBJECT'
), t AS (
  SELECT *, timezone('UTC', coalesce(
           try_strptime(ts, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%f%z'),
           try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S.%f%z'))) AS event_time
  FROM p WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND altitude IS NOT NULL
), d AS (
  SELECT DISTINCT ON (icao24, event_time) * FROM t WHERE event_time <= timezone('UTC', TIMESTAMP '2026-03-16 02:00:00')
  ORDER BY icao24, event_time, kafka_ts DESC, kafka_partition DESC, kafka_offset DESC
), n AS (
  SELECT *, lead(event_time) OVER (PARTITION BY icao24 ORDER BY event_time) AS next FROM d
)
SELECT icao24, event_time AS last_seen, callsign, latitude, longitude, altitude, next AS found_again
FROM n
WHERE coalesce(next, timezone('UTC', TIMESTAMP '2026-03-16 02:00:00')) - event_time > INTERVAL 300 SECOND
  AND NOT on_ground AND altitude > 500.0 AND latitude BETWEEN 8.5 AND 23.5 AND longitude BETWEEN 102.0 AND 109.5
