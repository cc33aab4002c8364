-- Distinct messages whose value is not a JSON object.
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
       timezone('UTC', kafka_ts) AS kafka_ts, value
FROM live_messages
WHERE NOT CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
