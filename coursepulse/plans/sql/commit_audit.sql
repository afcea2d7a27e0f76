WITH msg AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM access_log
),
f AS (
  SELECT *, string_split(regexp_replace(value, '\t+\z', ''), chr(9)) AS fl FROM msg
),
p AS (
  SELECT *,
    (value IS NOT NULL AND len(fl) >= 5) AS fields_ok,
    CASE WHEN regexp_matches(fl[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z')
         THEN try_strptime(fl[2], '%Y-%m-%d %H:%M:%S') END AS et,
    string_split(regexp_replace(fl[3], ' +\z', ''), ' ')[2] AS url,
    CASE WHEN regexp_matches(fl[4], '^[+-]?[0-9]+\z') THEN TRY_CAST(fl[4] AS INTEGER) END AS st
  FROM f
),
q AS (
  SELECT *,
    CASE WHEN url IS NULL THEN NULL
         WHEN starts_with(url, '/class')
           THEN TRY_CAST(NULLIF(regexp_extract(url, '^/class[^/]*/([+-]?[0-9]+)[.]', 1), '') AS INTEGER)
         ELSE 0 END AS cid
  FROM p
),
c AS (
  SELECT *,
    CASE WHEN NOT fields_ok THEN 'fields' WHEN et IS NULL THEN 'time' WHEN url IS NULL THEN 'request'
         WHEN cid IS NULL THEN 'course_id' WHEN st IS NULL THEN 'status' END AS reject_reason
  FROM q
),
commits AS (SELECT DISTINCT * FROM queue_commits),
found AS (
  SELECT m.topic, m.kafka_partition, m.kafka_offset, any_value(m.kafka_ts) AS kafka_ts,
         any_value(m.reject_reason IS NULL AND m.cid <> 0) AS is_click,
         min(k.batch_id) AS batch_id, arg_min(k.commit_ts, k.batch_id) AS commit_ts
  FROM c m LEFT JOIN commits k ON m.topic = k.topic AND m.kafka_partition = k.kafka_partition AND k.committed_offset >= m.kafka_offset
  GROUP BY 1, 2, 3
)
SELECT batch_id, count(kafka_ts) AS messages, count(*) FILTER (is_click) AS course_clicks,
       CAST(max(floor((epoch_us(commit_ts) - epoch_us(kafka_ts)) / 1000000.0)) AS BIGINT) AS max_wait_s
FROM (SELECT DISTINCT batch_id FROM queue_commits) FULL JOIN found USING (batch_id) GROUP BY 1
