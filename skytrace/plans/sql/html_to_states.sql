-- Aircraft rows of saved pages: rows of at least 7 cells with an id and two non-zero coordinates.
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
)
SELECT poll_id, row_index, icao24, callsign, origin_country, longitude, latitude, altitude, capture_time FROM kept
