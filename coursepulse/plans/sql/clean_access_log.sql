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
clicks AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, fl[1] AS ip, et AS event_time, cid AS course_id,
         st AS status_code, fl[5] AS referrer
  FROM c WHERE reject_reason IS NULL AND cid <> 0
),
referred AS (
  SELECT topic, kafka_partition, kafka_offset,
         regexp_extract(replace(referrer, '//', '/'), '^[^/]*/([^/]*)/+[^/]', 1) AS host,
         course_id, event_time
  FROM clicks
),
daily AS (
  SELECT CAST(event_time AS DATE) AS day, course_id, CAST(count(*) AS BIGINT) AS click_count
  FROM clicks GROUP BY 1, 2
),
daily_ref AS (
  SELECT CAST(event_time AS DATE) AS day, host, course_id, CAST(count(*) AS BIGINT) AS click_count
  FROM referred WHERE host <> '' GROUP BY 1, 2, 3
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN reject_reason IS NULL THEN fl[1] END AS ip,
       CASE WHEN reject_reason IS NULL THEN et END AS event_time,
       CASE WHEN reject_reason IS NULL THEN cid END AS course_id,
       CASE WHEN reject_reason IS NULL THEN st END AS status_code,
       CASE WHEN reject_reason IS NULL THEN fl[5] END AS referrer,
       reject_reason
FROM c
