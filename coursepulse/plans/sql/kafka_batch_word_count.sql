WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM access_log WHERE value IS NOT NULL),
t AS (SELECT make_timestamp((epoch_us(kafka_ts) // 5000000) * 5000000) AS batch_start, unnest(CASE WHEN value = '' THEN ['']
            WHEN regexp_replace(value, ' +\z', '') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(regexp_replace(value, ' +\z', ''), ' ') END) AS word FROM m)
SELECT batch_start, word, CAST(count(*) AS BIGINT) AS word_count FROM t GROUP BY 1, 2
