-- Distinct clients with their sales span and totals.
SELECT client_name, client_nip, COUNT(*) AS sales, MIN(sale_date) AS first_sale_date,
       MAX(sale_date) AS last_sale_date, CAST(SUM(netto_value) AS DECIMAL(38,2)) AS netto_total,
       CAST(SUM(brutto_value) AS DECIMAL(38,2)) AS brutto_total
FROM sale_facts GROUP BY client_name, client_nip
