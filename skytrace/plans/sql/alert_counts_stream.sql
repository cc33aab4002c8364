-- Rapid-descent alerts per five-minute event-time window over the whole topic.
WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
  FROM live_messages
), p AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN ok THEN json_extract_string(value, '$.icao24') END AS icao24,
         CASE WHEN ok THEN json_extract_string(value, '$.callsign') END AS callsign,
         CASE WHEN ok AND json_type(value, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.latitude') AS DOUBLE) END AS latitude,
         CASE WHEN ok AND json_type(value, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.longitude') AS DOUBLE) END AS longitude,
         CASE WHEN ok AND json_type(value, '$.baro_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.baro_altitude') AS DOUBLE) END AS baro_altitude,
         CASE WHEN ok AND json_type(value, '$.velocity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.velocity') AS DOUBLE) END AS velocity,
         CASE WHEN ok AND json_type(value, '$.vertical_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.vertical_rate') AS DOUBLE) END AS vertical_rate,
         CASE WHEN ok THEN json_extract_string(value, '$.timestamp') END AS ts
  FROM m
), t AS (
  SELECT *, timezone('UTC', coalesce(
           try_strptime(ts, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%f%z'),
           try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S.%f%z'))) AS event_time,
         (latitude >= 8.5 AND latitude <= 23.5 AND longitude >= 102.0 AND longitude <= 109.5) AS in_vietnam
  FROM p
)
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300)::TIMESTAMPTZ AT TIME ZONE 'UTC' AS window_start,
       (to_timestamp(floor(epoch(event_time) / 300) * 300 + 300))::TIMESTAMPTZ AT TIME ZONE 'UTC' AS window_end,
       count(*) AS alert_rows, count(DISTINCT icao24) AS alert_aircraft
FROM t
WHERE event_time IS NOT NULL
  AND (vertical_rate < 0 AND -vertical_rate > 5.0 AND baro_altitude > 500.0 AND in_vietnam) IS TRUE
GROUP BY 1, 2
