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
pieces AS (
  SELECT course_id, list_filter(string_split(regexp_extract(referrer, '^[^?]*\?([^#]*)', 1), '&'),
    lambda x: contains(x, '=') AND split_part(x, '=', 1) IN ('q', 'wd', 'p'))[1] AS piece
  FROM clicks
),
written AS (SELECT course_id, substr(piece, strpos(piece, '=') + 1) AS term FROM pieces WHERE piece IS NOT NULL),
terms AS (
  SELECT course_id, regexp_replace(
    CASE WHEN regexp_matches(term, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?\z)') THEN term
         ELSE url_decode(replace(term, '+', ' ')) END, '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS term
  FROM written
)
SELECT term, course_id, any_value(name) AS name, count(*) AS click_count
FROM terms LEFT JOIN courses USING (course_id) WHERE term <> '' GROUP BY term, course_id
