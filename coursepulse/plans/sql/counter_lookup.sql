WITH daily AS (SELECT NULL::DATE AS day, NULL::INTEGER AS course_id, NULL::BIGINT AS click_count WHERE false),
stored AS (
  SELECT CAST(try_strptime(regexp_extract(row_key, '^([0-9]{8})_([+-]?[0-9]+)\z', 1), '%Y%m%d') AS DATE) AS day,
         TRY_CAST(regexp_extract(row_key, '^([0-9]{8})_([+-]?[0-9]+)\z', 2) AS INTEGER) AS course_id,
         click_count
  FROM course_counters WHERE regexp_matches(row_key, '^([0-9]{8})_([+-]?[0-9]+)\z')
),
stored_ok AS (
  SELECT day, course_id, CAST(sum(click_count) AS BIGINT) AS click_count
  FROM stored WHERE day IS NOT NULL AND course_id IS NOT NULL GROUP BY 1, 2
),
totals AS (
  SELECT day, course_id, CAST(sum(click_count) AS BIGINT) AS click_count
  FROM (SELECT * FROM stored_ok UNION ALL SELECT * FROM daily) GROUP BY 1, 2
)
SELECT CAST(d.day AS DATE) AS day, co.course_id, CAST(COALESCE(s.click_count, 0) AS BIGINT) AS click_count
FROM courses co
CROSS JOIN (SELECT unnest(generate_series(DATE '2024-05-01', DATE '2024-05-31', INTERVAL 1 DAY)) AS day) d
LEFT JOIN stored_ok s ON s.course_id = co.course_id AND s.day = CAST(d.day AS DATE)
