-- Messages the collector publishes: per poll the saved page's rows when it has any, else the payload's decoded states.
WITH p AS (
  SELECT poll_id, fetched_at, regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS trs
  FROM poll_captures WHERE html IS NOT NULL
), r AS (
  SELECT poll_id, fetched_at, UNNEST(trs) AS tr, UNNEST(range(len(trs))) AS row_index FROM p
), c AS (
  SELECT poll_id, fetched_at, row_index,
         list_transform(regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1), lambda x: regexp_replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '^[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS cells
  FROM r
), f AS (
  SELECT poll_id, CAST(row_index AS INTEGER) AS row_index, len(cells) AS n_cells,
         cells[1] AS icao24, NULLIF(cells[2], '') AS callsign, cells[3] AS origin_country,
         TRY_CAST(NULLIF(regexp_extract(cells[5], '-?[0-9]+\.[0-9]+'), '') AS DOUBLE) AS longitude,
         TRY_CAST(NULLIF(regexp_extract(cells[6], '-?[0-9]+\.[0-9]+'), '') AS DOUBLE) AS latitude,
         coalesce(TRY_CAST(NULLIF(regexp_extract(cells[7], '[0-9]+'), '') AS DOUBLE), 0.0) AS altitude,
         CAST(floor(epoch(fetched_at)) AS BIGINT) AS capture_time
  FROM c
), kept AS (
  SELECT * FROM f
  WHERE n_cells >= 7 AND icao24 <> '' AND longitude IS NOT NULL AND latitude IS NOT NULL
    AND longitude <> 0.0 AND latitude <> 0.0
),
ap AS (
  SELECT poll_id, fetched_at, payload
  FROM poll_captures
  WHERE http_status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    AND json_type(payload, '$.states') = 'ARRAY'
), ad AS (
  SELECT poll_id, fetched_at,
         CASE WHEN json_type(payload, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(payload, '$.time') AS BIGINT) END AS t,
         CAST(json_extract(payload, '$.states') AS JSON[]) AS states
  FROM ap
), ae AS (
  SELECT poll_id, fetched_at, t, UNNEST(states) AS el, UNNEST(range(len(states))) AS state_index FROM ad
),
api AS (SELECT poll_id, CAST(state_index AS INTEGER) AS state_index, timezone('UTC', fetched_at) AS "timestamp",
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
FROM ae
WHERE json_type(el) = 'ARRAY' AND json_array_length(el) >= 17
),
pages AS (SELECT DISTINCT poll_id FROM kept)
SELECT k.poll_id, 'html' AS source, k.row_index AS state_index, k.icao24, k.callsign, k.origin_country,
       k.longitude, k.latitude, k.altitude AS baro_altitude, timezone('UTC', pc.fetched_at) AS event_time
FROM kept k JOIN poll_captures pc USING (poll_id)
UNION ALL
SELECT a.poll_id, 'api', a.state_index, a.icao24, a.callsign, a.origin_country,
       a.longitude, a.latitude, a.baro_altitude, a."timestamp"
FROM api a WHERE a.poll_id NOT IN (SELECT poll_id FROM pages)
