-- Every object of the 2026-03-15 folders: readability, envelope, time and number of states.
WITH o AS (
  SELECT object_key, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
  FROM archive_objects
  WHERE regexp_matches(object_key, '^[^/]+/2026/03/15/')
)
SELECT object_key, readable,
       CASE WHEN readable THEN CASE WHEN json_exists(body, '$.time') THEN 'positional' ELSE 'records' END END AS envelope,
       CASE WHEN readable AND json_type(body, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.time') AS BIGINT) END AS poll_time,
       CASE WHEN readable AND json_type(body, '$.states') = 'ARRAY' THEN CAST(json_array_length(body, '$.states') AS INTEGER) END AS states_count
FROM o
