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
records AS (
  SELECT topic, kafka_partition, kafka_offset, fl[1] AS ip, et AS event_time, cid AS course_id, fl[5] AS referrer
  FROM c WHERE reject_reason IS NULL
),
days AS (SELECT DISTINCT ip, CAST(event_time AS DATE) AS day FROM records),
firsts AS (SELECT ip, min(day) AS first_day FROM days GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors FROM days JOIN firsts USING (ip) GROUP BY 1, 2
