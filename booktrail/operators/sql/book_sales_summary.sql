-- Per book: sales, quantity, distinct clients, totals and the sale-date span.
SELECT book_id, COUNT(*) AS sales,
       SUM(CASE WHEN regexp_full_match(quantity_sold, '[+-]?[0-9]+') THEN TRY_CAST(quantity_sold AS BIGINT) END) AS quantity,
       COUNT(DISTINCT (client_name, client_nip)) AS clients,
       CAST(SUM(netto_value) AS DECIMAL(38,2)) AS netto_total,
       CAST(SUM(brutto_value) AS DECIMAL(38,2)) AS brutto_total,
       MIN(sale_date) AS first_sale_date, MAX(sale_date) AS last_sale_date
FROM sale_facts GROUP BY book_id
