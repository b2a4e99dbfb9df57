-- One row per account and raw column, nulls included.
SELECT account_id, outcome, column_name, v
FROM (SELECT COLUMNS(*)::BIGINT, default_next_month::INTEGER AS outcome FROM credit_accounts)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (account_id, outcome))))
