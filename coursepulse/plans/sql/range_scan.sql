SELECT row_key, click_count FROM course_counters WHERE row_key >= '20240510' AND row_key < '20240520'
