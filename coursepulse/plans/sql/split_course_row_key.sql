WITH k AS (
  SELECT row_key, click_count,
         CAST(try_strptime(regexp_extract(row_key, '^([0-9]{8})_([+-]?[0-9]+)\z', 1), '%Y%m%d') AS DATE) AS d,
         TRY_CAST(regexp_extract(row_key, '^([0-9]{8})_([+-]?[0-9]+)\z', 2) AS INTEGER) AS c
  FROM course_counters
)
SELECT row_key,
       CASE WHEN regexp_matches(row_key, '^([0-9]{8})_([+-]?[0-9]+)\z') AND d IS NOT NULL AND c IS NOT NULL THEN d END AS day,
       CASE WHEN regexp_matches(row_key, '^([0-9]{8})_([+-]?[0-9]+)\z') AND d IS NOT NULL AND c IS NOT NULL THEN c END AS course_id,
       click_count
FROM k
