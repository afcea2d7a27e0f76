WITH rows_ AS (SELECT DISTINCT * FROM deliveries),
firsts AS (SELECT topic, kafka_partition, kafka_offset, min(received_ts) AS first_ts, count(*) AS n FROM rows_ GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY received_ts) AS delivery FROM rows_
),
again AS (
  SELECT r.topic, r.kafka_partition, r.kafka_offset, epoch_us(received_ts) - epoch_us(first_ts) AS delay
  FROM ranked r JOIN firsts USING (topic, kafka_partition, kafka_offset) WHERE delivery > 1
)
SELECT topic, kafka_partition, count(DISTINCT a.kafka_offset) AS messages, count(a.delay) AS redeliveries,
       CAST(sum(a.delay) AS DOUBLE) / 1e6 / count(a.delay) AS avg_delay_s,
       CAST(max(a.delay) AS DOUBLE) / 1e6 AS max_delay_s
FROM (SELECT DISTINCT topic, kafka_partition FROM deliveries) LEFT JOIN again a USING (topic, kafka_partition) GROUP BY 1, 2
