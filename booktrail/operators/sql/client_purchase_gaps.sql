-- Purchase days per client and the largest and mean gap between them.
WITH d AS (SELECT DISTINCT client_name, client_nip, sale_date FROM sale_facts),
g AS (SELECT *, sale_date - LAG(sale_date) OVER (PARTITION BY client_name, client_nip ORDER BY sale_date) AS gap FROM d)
SELECT client_name, client_nip, COUNT(*) AS purchase_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days,
       CASE WHEN COUNT(*) > 1 THEN CAST(MAX(sale_date) - MIN(sale_date) AS DOUBLE) / (COUNT(*) - 1) END AS mean_gap_days
FROM g GROUP BY client_name, client_nip
