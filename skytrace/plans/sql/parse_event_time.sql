-- Each distinct message's timestamp text and the UTC instant it names.
WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value
  FROM live_messages
), t AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
              THEN json_extract_string(value, '$.timestamp') END AS ts
  FROM m
)
SELECT kafka_partition, kafka_offset, ts AS "timestamp",
       timezone('UTC', coalesce(
         try_strptime(ts, '%Y-%m-%dT%H:%M:%S%z'),
         try_strptime(ts, '%Y-%m-%dT%H:%M:%S.%f%z'),
         try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S%z'),
         try_strptime(ts || '+00:00', '%Y-%m-%dT%H:%M:%S.%f%z'))) AS event_time
FROM t
