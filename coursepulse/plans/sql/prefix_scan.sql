SELECT row_key, click_count FROM course_counters WHERE starts_with(row_key, '20240515_120')
