-- The topic as delivered once per (partition, offset), values unchanged.
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset,
       timezone('UTC', kafka_ts) AS kafka_ts, msg_key, value
FROM live_messages
