SELECT id AS row_key, 'info' AS family, 'name' AS qualifier, name AS value FROM user_accounts WHERE name IS NOT NULL
UNION ALL
SELECT id, 'info', 'passwd', passwd FROM user_accounts WHERE passwd IS NOT NULL
