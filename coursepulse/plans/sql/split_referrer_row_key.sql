WITH k AS (
  SELECT row_key, click_count,
         regexp_matches(row_key, '(?s)^([0-9]{8})_(.*)_([+-]?[0-9]+)\z') AS m,
         CAST(try_strptime(regexp_extract(row_key, '(?s)^([0-9]{8})_(.*)_([+-]?[0-9]+)\z', 1), '%Y%m%d') AS DATE) AS d,
         regexp_extract(row_key, '(?s)^([0-9]{8})_(.*)_([+-]?[0-9]+)\z', 2) AS h,
         TRY_CAST(regexp_extract(row_key, '(?s)^([0-9]{8})_(.*)_([+-]?[0-9]+)\z', 3) AS INTEGER) AS c
  FROM referrer_counters
)
SELECT row_key,
       CASE WHEN m AND d IS NOT NULL AND c IS NOT NULL THEN d END AS day,
       CASE WHEN m AND d IS NOT NULL AND c IS NOT NULL THEN h END AS host,
       CASE WHEN m AND d IS NOT NULL AND c IS NOT NULL THEN c END AS course_id,
       click_count
FROM k
