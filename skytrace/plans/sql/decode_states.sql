-- Typed state records of successful API payloads: one per vector of at least 17 slots.
WITH p AS (
  SELECT poll_id, fetched_at, payload
  FROM poll_captures
  WHERE http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    AND json_type(payload, '$.states') = 'ARRAY'
), d AS (
  SELECT poll_id, fetched_at,
         CASE WHEN json_type(payload, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.time') AS BIGINT) END AS t,
         CAST(json_extract(payload, '$.states') AS JSON[]) AS states
  FROM p
), e AS (
  SELECT poll_id, fetched_at, t, UNNEST(states) AS el, UNNEST(range(len(states))) AS state_index FROM d
)
SELECT poll_id, CAST(state_index AS INTEGER) AS state_index, timezone('UTC', fetched_at) AS "timestamp",
       timezone('UTC', to_timestamp(t)) AS snapshot_time,
       json_extract_string(el, '$[0]') AS icao24,
       NULLIF(regexp_replace(json_extract_string(el, '$[1]'), '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS callsign,
       json_extract_string(el, '$[2]') AS origin_country,
       CASE WHEN json_type(el, '$[3]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$[3]') AS BIGINT) END AS time_position,
       CASE WHEN json_type(el, '$[4]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$[4]') AS BIGINT) END AS last_contact,
       CASE WHEN json_type(el, '$[5]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[5]') AS DOUBLE) END AS longitude,
       CASE WHEN json_type(el, '$[6]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[6]') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(el, '$[7]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[7]') AS DOUBLE) END AS baro_altitude,
       CASE WHEN json_type(el, '$[8]') = 'BOOLEAN' THEN CAST(json_extract(el, '$[8]') AS BOOLEAN) END AS on_ground,
       CASE WHEN json_type(el, '$[9]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[9]') AS DOUBLE) END AS velocity,
       CASE WHEN json_type(el, '$[10]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[10]') AS DOUBLE) END AS true_track,
       CASE WHEN json_type(el, '$[11]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[11]') AS DOUBLE) END AS vertical_rate,
       CASE WHEN json_type(el, '$[12]') = 'ARRAY' THEN TRY_CAST(json_extract(el, '$[12]') AS INTEGER[]) END AS sensors,
       CASE WHEN json_type(el, '$[13]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[13]') AS DOUBLE) END AS geo_altitude,
       json_extract_string(el, '$[14]') AS squawk,
       CASE WHEN json_type(el, '$[15]') = 'BOOLEAN' THEN CAST(json_extract(el, '$[15]') AS BOOLEAN) END AS spi,
       CASE WHEN json_type(el, '$[16]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$[16]') AS INTEGER) END AS position_source
FROM e
WHERE json_type(el) = 'ARRAY' AND json_array_length(el) >= 17
