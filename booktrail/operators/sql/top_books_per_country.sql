-- Per country, the five books with the largest quantity sold.
SELECT country, CAST(rn AS INTEGER) AS rank, book_id, quantity, netto_total FROM (
  SELECT country, book_id,
         COALESCE(SUM(CASE WHEN regexp_full_match(quantity_sold, '[+-]?[0-9]+') THEN TRY_CAST(quantity_sold AS BIGINT) END), 0) AS quantity,
         CAST(SUM(netto_value) AS DECIMAL(38,2)) AS netto_total,
         ROW_NUMBER() OVER (PARTITION BY country ORDER BY quantity DESC, book_id) AS rn
  FROM sale_facts GROUP BY country, book_id)
WHERE rn <= 5
