-- Every message of the classifications topic, each once, unchanged (tombstones included).
SELECT topic, kafka_partition, kafka_offset, msg_key, value, msg_time
FROM classification_messages
WHERE topic = 'classifications'
