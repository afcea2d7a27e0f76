WITH ev AS (
  SELECT row_key, family, qualifier, value, ts, 0 AS is_edit, CAST(0 AS BIGINT) AS edit_id, 'put' AS op FROM profile_cells
  UNION ALL
  SELECT DISTINCT row_key, family, qualifier, value, ts, 1, edit_id, op FROM cell_edits WHERE family IN ('info', 'stats')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, is_edit DESC, edit_id DESC) AS rn FROM ev
)
SELECT row_key, family, qualifier, value, ts FROM ranked WHERE rn = 1 AND op = 'put'
