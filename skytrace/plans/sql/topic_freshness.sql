-- Per topic partition: distinct offsets, holes, last broker time and staleness at 2026-03-16 02:00 UTC.
SELECT kafka_partition, count(DISTINCT kafka_offset) AS messages, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       timezone('UTC', max(kafka_ts)) AS last_ts,
       max(kafka_ts) < TIMESTAMPTZ '2026-03-16 01:55:00+00' AS stale
FROM live_messages GROUP BY kafka_partition
