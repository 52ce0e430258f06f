-- Clients by month of first purchase, and active clients in each later month.
WITH m AS (SELECT DISTINCT client_name, client_nip, year(sale_date) * 12 + month(sale_date) - 1 AS mi FROM sale_facts),
c AS (SELECT *, MIN(mi) OVER (PARTITION BY client_name, client_nip) AS cohort FROM m),
sizes AS (SELECT cohort, COUNT(*) AS cohort_clients FROM c WHERE mi = cohort GROUP BY cohort)
SELECT printf('%04d%02d', CAST(floor(c.cohort / 12) AS INTEGER), CAST(c.cohort % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(c.mi - c.cohort AS INTEGER) AS months_since, COUNT(*) AS active_clients, ANY_VALUE(s.cohort_clients) AS cohort_clients
FROM c JOIN sizes s USING (cohort) GROUP BY c.cohort, c.mi - c.cohort
