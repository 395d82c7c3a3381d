DELETE FROM accounts WHERE NOT is_active;
