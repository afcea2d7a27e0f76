WITH candidates AS (
  SELECT row_key, family, qualifier, value, ts, 0 AS is_edit FROM profile_cells
  UNION ALL SELECT row_key, family, qualifier, value, ts, 1 FROM cell_edits WHERE op = 'put'
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, is_edit DESC, value DESC NULLS LAST) AS place FROM candidates
)
SELECT row_key, family, qualifier, value FROM placed WHERE place = 1 AND family IN ('info', 'tmp') AND value IS NOT NULL
