-- Accounts created on one UTC calendar day. :dt is bound as a DATE value.
SELECT id, name, created_at
FROM accounts
WHERE created_at >= make_timestamp(year(:dt), month(:dt), day(:dt), 0, 0, 0, 'UTC')
  AND created_at < make_timestamp(year(:dt + 1), month(:dt + 1), day(:dt + 1), 0, 0, 0, 'UTC')
