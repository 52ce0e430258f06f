-- Each client's gross per month and the running total.
SELECT client_name, client_nip, sale_month, month_brutto,
       CAST(SUM(month_brutto) OVER (PARTITION BY client_name, client_nip ORDER BY sale_month) AS DECIMAL(38,2)) AS cumulative_brutto
FROM (SELECT client_name, client_nip, sale_month, CAST(SUM(brutto_value) AS DECIMAL(38,2)) AS month_brutto
      FROM sale_facts GROUP BY ALL)
