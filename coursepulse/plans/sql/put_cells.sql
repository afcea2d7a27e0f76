WITH cand AS (
  SELECT row_key, family, qualifier, value, ts, 0 AS is_edit FROM profile_cells
  UNION ALL
  SELECT DISTINCT row_key, family, qualifier, value, ts, 1 AS is_edit FROM cell_edits WHERE op = 'put'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, is_edit DESC, value DESC NULLS LAST) AS rn
  FROM cand
)
SELECT row_key, family, qualifier, value, ts FROM ranked WHERE rn = 1
