SELECT p.row_key, p.family, p.qualifier, p.value, p.ts FROM profile_cells p
WHERE NOT EXISTS (SELECT 1 FROM cell_edits e WHERE e.op = 'delete' AND e.row_key = p.row_key AND e.family = p.family AND e.qualifier = p.qualifier)
