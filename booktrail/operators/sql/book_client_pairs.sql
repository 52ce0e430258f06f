-- Distinct (book, client) pairs with sales, quantity and net total.
SELECT book_id, client_name, client_nip, COUNT(*) AS sales,
       SUM(CASE WHEN regexp_full_match(quantity_sold, '[+-]?[0-9]+') THEN TRY_CAST(quantity_sold AS BIGINT) END) AS quantity,
       CAST(SUM(netto_value) AS DECIMAL(38,2)) AS netto_total
FROM sale_facts GROUP BY book_id, client_name, client_nip
