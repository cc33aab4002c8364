-- Hourly density reports of the nightly runs for 2026-03-14 to 2026-03-16, each over its own folders.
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
), rows AS (
  SELECT object_key, state_index,
         CASE WHEN is_vector THEN timezone('UTC', to_timestamp(t))
              ELSE timezone('UTC', coalesce(
                     try_strptime(ts, '%Y-%m-%dT%H:%M:%S%z'),
                     try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%f%z'),
                     try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S%z'),
                     try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S.%f%z'))) END AS "timestamp",
         CASE WHEN is_vector THEN json_extract_string(el, '$[0]') ELSE json_extract_string(el, '$.icao24') END AS icao24,
         CASE WHEN is_vector THEN json_extract_string(el, '$[1]') ELSE json_extract_string(el, '$.callsign') END AS callsign,
         CASE WHEN is_vector THEN json_extract_string(el, '$[2]') ELSE json_extract_string(el, '$.origin_country') END AS origin_country,
         CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[5]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[5]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.longitude') AS DOUBLE) END END AS longitude,
         CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[6]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[6]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.latitude') AS DOUBLE) END END AS latitude,
         CASE WHEN is_vector THEN CASE WHEN json_type(el, '$[7]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$[7]') AS DOUBLE) END ELSE CASE WHEN json_type(el, '$.baro_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(el, '$.baro_altitude') AS DOUBLE) END END AS altitude
  FROM typed
)
SELECT CAST(strptime(regexp_extract(object_key, '^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS run_date, CAST("timestamp" AS DATE) AS analysis_date,
       CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS flight_count, count(DISTINCT icao24) AS unique_aircraft, count(*) / 3600.0 AS avg_density
FROM rows
WHERE icao24 IS NOT NULL AND CAST(strptime(regexp_extract(object_key, '^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) BETWEEN DATE '2026-03-14' AND DATE '2026-03-16'
GROUP BY 1, 2, 3
