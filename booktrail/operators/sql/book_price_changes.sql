-- Consecutive price versions of each book with numeric prices, and the relative change.
WITH hist AS (
WITH v AS (SELECT rtrim(f.book_id, ' ') AS book_id, f.load_id, b.received_at,
                  arg_max(f.netto_value, f.line_no) AS netto_value, arg_max(f.vat, f.line_no) AS vat
           FROM book_feed f JOIN load_batches b USING (load_id) GROUP BY ALL),
s AS (SELECT *, LAG(load_id) OVER w AS prev_load, LAG(rtrim(netto_value, ' ')) OVER w AS prev_price
      FROM v WINDOW w AS (PARTITION BY book_id ORDER BY received_at, load_id))
SELECT book_id, netto_value, vat, received_at AS valid_from,
       LEAD(received_at) OVER (PARTITION BY book_id ORDER BY received_at, load_id) AS valid_to, load_id
FROM s WHERE prev_load IS NULL OR rtrim(netto_value, ' ') IS DISTINCT FROM prev_price
),
p AS (SELECT book_id, valid_from,
             CASE WHEN regexp_full_match(trim(netto_value, ' '), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(netto_value, ' ') AS DECIMAL(18,2)) END AS price
      FROM hist),
pairs AS (SELECT book_id, valid_from AS changed_at, price AS new_price,
                 LAG(price) OVER (PARTITION BY book_id ORDER BY valid_from) AS old_price,
                 LAG(valid_from) OVER (PARTITION BY book_id ORDER BY valid_from) AS prev_from
          FROM p)
SELECT book_id, changed_at, old_price, new_price,
       CASE WHEN old_price <> 0 THEN CAST(new_price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) END AS pct_change
FROM pairs WHERE prev_from IS NOT NULL AND old_price IS NOT NULL AND new_price IS NOT NULL
