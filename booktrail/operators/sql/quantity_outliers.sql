-- Sales whose quantity is far from the book's median by the robust MAD score.
WITH r AS (SELECT sales_id, book_id, CAST(quantity_sold AS BIGINT) AS quantity FROM sale_facts
           WHERE regexp_full_match(quantity_sold, '[0-9]+') AND TRY_CAST(quantity_sold AS BIGINT) IS NOT NULL),
m AS (SELECT book_id, CAST(quantile_cont(quantity, 0.5) AS DOUBLE) AS median_qty FROM r GROUP BY book_id),
d AS (SELECT book_id, CAST(quantile_cont(abs(r.quantity - m.median_qty), 0.5) AS DOUBLE) AS mad
      FROM r JOIN m USING (book_id) GROUP BY book_id)
SELECT r.sales_id, r.book_id, r.quantity, m.median_qty, d.mad,
       abs(r.quantity - m.median_qty) / (1.4826 * d.mad) AS score
FROM r JOIN m USING (book_id) JOIN d USING (book_id)
WHERE d.mad > 0 AND abs(r.quantity - m.median_qty) / (1.4826 * d.mad) > 3.5
