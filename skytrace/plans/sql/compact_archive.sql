-- The compacted archive: every non-null state element of every readable object, typed, with its folder date and hour.
WITH o AS (
  SELECT object_key, body FROM archive_objects
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), d AS (
  SELECT object_key,
         CASE WHEN json_type(body, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.time') AS BIGINT) END AS t,
         CAST(json_extract(body, '$.states') AS JSON[]) AS states
  FROM o WHERE json_type(body, '$.states') = 'ARRAY'
), e AS (
  SELECT object_key, t, UNNEST(states) AS el, UNNEST(range(len(states))) AS state_index FROM d
), typed AS (
  SELECT object_key, CAST(state_index AS INTEGER) AS state_index, t, el, json_type(el) = 'ARRAY' AS is_vector,
         json_extract_string(el, '$.timestamp') AS ts
  FROM e WHERE json_type(el) <> 'NULL'
)
SELECT object_key, state_index, CAST(strptime(regexp_extract(object_key, '^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS folder_date, CAST(regexp_extract(object_key, '^[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/([0-9]{2})/', 1) AS INTEGER) AS folder_hour,
       CASE WHEN is_vector THEN timezone('UTC', to_timestamp(t))
            ELSE timezone('UTC', coalesce(
                   try_strptime(ts, '%Y-%m-%dT%H:%M:%S%z'),
                   try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%f%z'),
                   try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S%z'),
                   try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S.%f%z'))) END AS snapshot_time,
       CASE WHEN is_vector THEN json_extract_string(el, '$[0]') ELSE json_extract_string(el, '$.icao24') END AS icao24,
       CASE WHEN is_vector THEN json_extract_string(el, '$[1]') ELSE json_extract_string(el, '$.callsign') END AS callsign,
       CASE WHEN is_vector THEN json_extract_string(el, '$[2]') ELSE json_extract_string(el, '$.origin_country') END AS origin_country,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[3]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$[3]') AS BIGINT) END ELSE CASE WHEN json_type(el, '$.time_position') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.time_position') AS BIGINT) END END AS time_position,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[4]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$[4]') AS BIGINT) END ELSE CASE WHEN json_type(el, '$.last_contact') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.last_contact') AS BIGINT) END END AS last_contact,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[5]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[5]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.longitude') AS DOUBLE) END END AS longitude,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[6]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[6]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.latitude') AS DOUBLE) END END AS latitude,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[7]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[7]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.baro_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.baro_altitude') AS DOUBLE) END END AS baro_altitude,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[8]') = 'BOOLEAN' THEN CAST(json_extract(el, '$[8]') AS BOOLEAN) END ELSE CASE WHEN json_type(el, '$.on_ground') = 'BOOLEAN' THEN CAST(json_extract(el, '$.on_ground') AS BOOLEAN) END END AS on_ground,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[9]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[9]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.velocity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.velocity') AS DOUBLE) END END AS velocity,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[10]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[10]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.true_track') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.true_track') AS DOUBLE) END END AS true_track,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[11]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[11]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.vertical_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.vertical_rate') AS DOUBLE) END END AS vertical_rate,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[12]') = 'ARRAY' THEN TRY_CAST(json_extract(el, '$[12]') AS INTEGER[]) END ELSE CASE WHEN json_type(el, '$.sensors') = 'ARRAY' THEN TRY_CAST(json_extract(el, '$.sensors') AS INTEGER[]) END END AS sensors,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[13]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[13]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.geo_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.geo_altitude') AS DOUBLE) END END AS geo_altitude,
       CASE WHEN is_vector THEN json_extract_string(el, '$[14]') ELSE json_extract_string(el, '$.squawk') END AS squawk,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[15]') = 'BOOLEAN' THEN CAST(json_extract(el, '$[15]') AS BOOLEAN) END ELSE CASE WHEN json_type(el, '$.spi') = 'BOOLEAN' THEN CAST(json_extract(el, '$.spi') AS BOOLEAN) END END AS spi,
       CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[16]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$[16]') AS INTEGER) END ELSE CASE WHEN json_type(el, '$.position_source') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(el, '$.position_source') AS INTEGER) END END AS position_source
FROM typed
