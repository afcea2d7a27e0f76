WITH ch AS (SELECT DISTINCT change_id, change_ts, op, id, name, passwd, set_cols FROM account_changes),
ld AS (SELECT id, change_ts AS dts, change_id AS did FROM (
         SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) AS rn FROM ch WHERE op = 'delete')
       WHERE rn = 1),
after AS (SELECT ch.* FROM ch LEFT JOIN ld ON ld.id = ch.id
          WHERE ch.op = 'upsert' AND (ld.id IS NULL OR ch.change_ts > ld.dts OR (ch.change_ts = ld.dts AND ch.change_id > ld.did))),
ln AS (SELECT id, name FROM (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) AS rn
                             FROM after WHERE list_contains(set_cols, 'name')) WHERE rn = 1),
lp AS (SELECT id, passwd FROM (SELECT id, passwd, row_number() OVER (PARTITION BY id ORDER BY change_ts DESC, change_id DESC) AS rn
                               FROM after WHERE list_contains(set_cols, 'passwd')) WHERE rn = 1),
alive AS (SELECT id FROM after UNION SELECT u.id FROM user_accounts u WHERE NOT EXISTS (SELECT 1 FROM ld WHERE ld.id = u.id))
SELECT a.id,
       CASE WHEN ln.id IS NOT NULL THEN ln.name WHEN ld.id IS NULL THEN u.name END AS name,
       CASE WHEN lp.id IS NOT NULL THEN lp.passwd WHEN ld.id IS NULL THEN u.passwd END AS passwd
FROM alive a LEFT JOIN ld ON ld.id = a.id LEFT JOIN user_accounts u ON u.id = a.id
     LEFT JOIN ln ON ln.id = a.id LEFT JOIN lp ON lp.id = a.id
