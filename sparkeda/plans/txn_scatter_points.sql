-- Quantity against revenue coloured by category, plottable rows only.
SELECT CAST(quantity AS DOUBLE) AS x, revenue AS y, category AS color FROM shop_txn WHERE quantity IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
