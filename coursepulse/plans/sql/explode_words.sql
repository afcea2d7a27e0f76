WITH t AS (SELECT line_no, CASE WHEN value = '' THEN ['']
            WHEN regexp_replace(value, ' +\z', '') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(regexp_replace(value, ' +\z', ''), ' ') END AS toks FROM text_lines)
SELECT line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM t
