-- Hourly report counts of the real-time path (distinct messages by event time) against the archive path (flattened rows).
WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
         CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
              THEN json_extract_string(value, '$.timestamp') END AS ts
  FROM live_messages
), speed AS (
  SELECT date_trunc('hour', t) AS hour_start, count(*) AS speed_reports
  FROM (SELECT timezone('UTC', coalesce(
                 try_strptime(ts, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%f%z'),
                 try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S%z'), try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S.%f%z'))) AS t
        FROM m)
  WHERE t IS NOT NULL GROUP BY 1
), o AS (
  SELECT body FROM archive_objects
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), d AS (
  SELECT CASE WHEN json_type(body, '$.time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.time') AS BIGINT) END AS t,
         CAST(json_extract(body, '$.states') AS JSON[]) AS states
  FROM o WHERE json_type(body, '$.states') = 'ARRAY'
), e AS (
  SELECT t, UNNEST(states) AS el FROM d
), rows AS (
  SELECT CASE WHEN json_type(el) = 'ARRAY' THEN timezone('UTC', to_timestamp(t))
              ELSE timezone('UTC', coalesce(
                     try_strptime(json_extract_string(el, '$.timestamp'), '%Y-%m-%dT%H:%M:%S%z'),
                     try_strptime(json_extract_string(el, '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                     try_strptime(json_extract_string(el, '$.timestamp') || '+00:00', '%Y-%m-%dT%H:%M:%S%z'),
                     try_strptime(json_extract_string(el, '$.timestamp') || '+00:00', '%Y-%m-%dT%H:%M:%S.%f%z'))) END AS ts,
         CASE WHEN json_type(el) = 'ARRAY' THEN json_extract_string(el, '$[0]') ELSE json_extract_string(el, '$.icao24') END AS icao24
  FROM e WHERE json_type(el) <> 'NULL'
), batch AS (
  SELECT date_trunc('hour', ts) AS hour_start, count(*) AS batch_reports
  FROM rows WHERE icao24 IS NOT NULL AND ts IS NOT NULL GROUP BY 1
)
SELECT hour_start, coalesce(speed_reports, 0) AS speed_reports, coalesce(batch_reports, 0) AS batch_reports,
       coalesce(speed_reports, 0) - coalesce(batch_reports, 0) AS difference
FROM speed FULL OUTER JOIN batch USING (hour_start)
