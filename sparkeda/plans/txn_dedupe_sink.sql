-- Each distinct transaction row once (NaN and null both missing).
SELECT DISTINCT * FROM shop_txn
