-- Sales ids sent again in later loads, and the staged columns each resend changed.
WITH v AS (SELECT rtrim(s.sales_id, ' ') AS sales_id, s.load_id, b.received_at,
                  arg_max({'sale_date': sale_date, 'client_name': client_name, 'client_nip': client_nip,
                           'book_id': book_id, 'quantity_sold': quantity_sold, 'unit_price': unit_price,
                           'netto_value': netto_value, 'brutto_value': brutto_value}, s.line_no) AS r
           FROM sale_feed s LEFT JOIN load_batches b USING (load_id) GROUP BY ALL),
p AS (SELECT *, LAG(r) OVER w AS pr, LAG(load_id) OVER w AS previous_load_id
      FROM v WINDOW w AS (PARTITION BY sales_id ORDER BY received_at, load_id))
SELECT sales_id, load_id, previous_load_id,
       list_filter(['sale_date', 'client_name', 'client_nip', 'book_id', 'quantity_sold', 'unit_price', 'netto_value', 'brutto_value'],
                   lambda c: CASE c WHEN 'sale_date' THEN r.sale_date IS DISTINCT FROM pr.sale_date
                               WHEN 'client_name' THEN r.client_name IS DISTINCT FROM pr.client_name
                               WHEN 'client_nip' THEN r.client_nip IS DISTINCT FROM pr.client_nip
                               WHEN 'book_id' THEN r.book_id IS DISTINCT FROM pr.book_id
                               WHEN 'quantity_sold' THEN r.quantity_sold IS DISTINCT FROM pr.quantity_sold
                               WHEN 'unit_price' THEN r.unit_price IS DISTINCT FROM pr.unit_price
                               WHEN 'netto_value' THEN r.netto_value IS DISTINCT FROM pr.netto_value
                               ELSE r.brutto_value IS DISTINCT FROM pr.brutto_value END) AS changed_columns
FROM p WHERE previous_load_id IS NOT NULL
