SELECT DISTINCT * FROM account_deltas
