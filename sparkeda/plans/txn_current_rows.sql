-- The latest loaded version of each transaction.
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) AS k FROM shop_txn) WHERE k = 1
