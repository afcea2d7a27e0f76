WITH ch AS (SELECT DISTINCT change_id, change_ts, op, id, name, passwd, set_cols FROM account_changes WHERE op = 'upsert'),
ids AS (SELECT id FROM user_accounts UNION SELECT id FROM ch),
ln AS (SELECT id, name FROM (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) AS rn
                             FROM ch WHERE list_contains(set_cols, 'name')) WHERE rn = 1),
lp AS (SELECT id, passwd FROM (SELECT id, passwd, row_number() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) AS rn
                               FROM ch WHERE list_contains(set_cols, 'passwd')) WHERE rn = 1)
SELECT i.id,
       CASE WHEN ln.id IS NOT NULL THEN ln.name ELSE u.name END AS name,
       CASE WHEN lp.id IS NOT NULL THEN lp.passwd ELSE u.passwd END AS passwd
FROM ids i LEFT JOIN user_accounts u ON u.id = i.id LEFT JOIN ln ON ln.id = i.id LEFT JOIN lp ON lp.id = i.id
