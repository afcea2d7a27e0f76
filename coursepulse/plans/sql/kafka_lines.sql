SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM access_log WHERE topic IN ('access.web', 'access.mobile')
