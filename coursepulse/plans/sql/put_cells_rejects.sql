SELECT DISTINCT edit_id, row_key, family, qualifier, value, ts FROM cell_edits WHERE op = 'put' AND family NOT IN ('info', 'stats')
