SELECT id, name, passwd FROM user_accounts u WHERE NOT EXISTS (SELECT 1 FROM account_changes c WHERE c.op = 'delete' AND c.id = u.id)
