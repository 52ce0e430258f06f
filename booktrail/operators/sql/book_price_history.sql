-- Validity intervals of each book's net price, one per run of equal prices.
WITH v AS (SELECT rtrim(f.book_id, ' ') AS book_id, f.load_id, b.received_at,
                  arg_max(f.netto_value, f.line_no) AS netto_value, arg_max(f.vat, f.line_no) AS vat
           FROM book_feed f JOIN load_batches b USING (load_id) GROUP BY ALL),
s AS (SELECT *, LAG(load_id) OVER w AS prev_load, LAG(rtrim(netto_value, ' ')) OVER w AS prev_price
      FROM v WINDOW w AS (PARTITION BY book_id ORDER BY received_at, load_id))
SELECT book_id, netto_value, vat, received_at AS valid_from,
       LEAD(received_at) OVER (PARTITION BY book_id ORDER BY received_at, load_id) AS valid_to, load_id
FROM s WHERE prev_load IS NULL OR rtrim(netto_value, ' ') IS DISTINCT FROM prev_price
