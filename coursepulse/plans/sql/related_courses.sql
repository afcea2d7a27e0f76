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
seen AS (SELECT DISTINCT ip, course_id FROM clicks),
sizes AS (SELECT course_id, count(*) AS size FROM seen GROUP BY 1),
common AS (
  SELECT a.course_id, b.course_id AS related_id, count(*) AS common
  FROM seen a JOIN seen b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY 1, 2
),
rated AS (
  SELECT common.*, common / CAST(s.size + r.size - common AS DOUBLE) AS similarity
  FROM common JOIN sizes s USING (course_id) JOIN sizes r ON r.course_id = related_id
),
placed AS (SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY similarity DESC, related_id) AS place FROM rated)
SELECT p.course_id, related_id, CAST(place AS INTEGER) AS place, name, common, similarity
FROM placed p LEFT JOIN courses t ON t.course_id = related_id WHERE place <= 10
