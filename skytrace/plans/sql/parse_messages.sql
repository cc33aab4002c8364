-- Each distinct message parsed into the 18 typed record fields; invalid JSON gives NULL fields.
WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
  FROM live_messages
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN ok THEN json_extract_string(value, '$.timestamp') END AS "timestamp",
       CASE WHEN ok THEN json_extract_string(value, '$.icao24') END AS icao24,
       CASE WHEN ok THEN json_extract_string(value, '$.callsign') END AS callsign,
       CASE WHEN ok THEN json_extract_string(value, '$.origin_country') END AS origin_country,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.time_position') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.time_position') AS BIGINT) END END AS time_position,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.last_contact') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.last_contact') AS BIGINT) END END AS last_contact,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.longitude') AS DOUBLE) END END AS longitude,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.latitude') AS DOUBLE) END END AS latitude,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.baro_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.baro_altitude') AS DOUBLE) END END AS baro_altitude,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.on_ground') = 'BOOLEAN' THEN CAST(json_extract(value, '$.on_ground') AS BOOLEAN) END END AS on_ground,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.velocity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.velocity') AS DOUBLE) END END AS velocity,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.true_track') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.true_track') AS DOUBLE) END END AS true_track,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.vertical_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.vertical_rate') AS DOUBLE) END END AS vertical_rate,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.sensors') = 'ARRAY' THEN TRY_CAST(json_extract(value, '$.sensors') AS INTEGER[]) END END AS sensors,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.geo_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.geo_altitude') AS DOUBLE) END END AS geo_altitude,
       CASE WHEN ok THEN json_extract_string(value, '$.squawk') END AS squawk,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.spi') = 'BOOLEAN' THEN CAST(json_extract(value, '$.spi') AS BOOLEAN) END END AS spi,
       CASE WHEN ok THEN CASE WHEN json_type(value, '$.position_source') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.position_source') AS INTEGER) END END AS position_source
FROM m
