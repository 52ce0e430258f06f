-- The fact table after replacing rows by key with the first staged sales load, all or nothing.
-- Catalogue lines current when each sales load arrived: per book id (trailing spaces
-- removed), the distinct lines of the latest books load received at or before the sales load.
WITH lines AS (SELECT DISTINCT s.*, rtrim(s.sales_id, ' ') AS sid_key, rtrim(s.book_id, ' ') AS book_key,
                      b.received_at, b.as_of
               FROM sale_feed s LEFT JOIN load_batches b USING (load_id)),
holders AS (SELECT DISTINCT rtrim(f.book_id, ' ') AS book_key, f.load_id AS book_load_id, b.received_at
            FROM book_feed f JOIN load_batches b USING (load_id)),
chosen AS (SELECT r.load_id, r.book_key, h.book_load_id
           FROM (SELECT DISTINCT load_id, book_key, received_at FROM lines) r
           JOIN holders h ON h.book_key = r.book_key AND h.received_at <= r.received_at
           QUALIFY ROW_NUMBER() OVER (PARTITION BY r.load_id, r.book_key
                                      ORDER BY h.received_at DESC, h.book_load_id DESC) = 1),
cat AS (SELECT c.load_id, c.book_key, f.load_id AS book_load_id, f.line_no AS book_line_no, f.book_id AS b_book_id,
               f.netto_value AS b_netto, f.vat AS b_vat, f.country AS b_country
        FROM chosen c JOIN (SELECT DISTINCT * FROM book_feed) f
          ON f.load_id = c.book_load_id AND rtrim(f.book_id, ' ') = c.book_key),
target AS (SELECT load_id FROM load_batches WHERE kind = 'sales' AND layout = 'rows'
           ORDER BY received_at, load_id LIMIT 1),
batch AS (SELECT * FROM lines WHERE load_id = (SELECT load_id FROM target)),
ins AS (
  SELECT b.sales_id, c.b_country AS country, substr(replace(b.sale_date, '-', ''), 1, 6) AS sale_month,
         CASE WHEN regexp_full_match(b.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(b.sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
         b.client_name, b.client_nip, b.book_id, b.quantity_sold,
         CASE WHEN regexp_full_match(b.unit_price, '[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(b.unit_price AS DECIMAL(18,2)) END AS unit_price,
         CASE WHEN regexp_full_match(b.netto_value, '[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(b.netto_value AS DECIMAL(18,2)) END AS netto_value,
         CASE WHEN regexp_full_match(c.b_vat, '[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(c.b_vat AS DECIMAL(18,2)) END AS vat,
         CASE WHEN regexp_full_match(b.brutto_value, '[0-9]{1,16}(\.[0-9]{1,2})?') THEN CAST(b.brutto_value AS DECIMAL(18,2)) END AS brutto_value
  FROM batch b JOIN cat c ON c.load_id = b.load_id AND c.book_key = b.book_key),
bad AS (SELECT (SELECT COUNT(*) FROM ins WHERE sales_id IS NULL OR country IS NULL OR sale_month IS NULL OR sale_date IS NULL
                  OR client_name IS NULL OR client_nip IS NULL OR book_id IS NULL OR quantity_sold IS NULL
                  OR unit_price IS NULL OR netto_value IS NULL OR vat IS NULL OR brutto_value IS NULL)
             + (SELECT COUNT(*) FROM (SELECT sales_id FROM ins GROUP BY sales_id HAVING COUNT(*) > 1)) AS n)
SELECT sales_id, country, sale_month, sale_date, client_name, client_nip, book_id, quantity_sold, unit_price,
       netto_value, vat, brutto_value FROM sale_facts
WHERE (SELECT n FROM bad) > 0 OR rtrim(sales_id, ' ') NOT IN (SELECT sid_key FROM batch)
UNION ALL
SELECT * FROM ins WHERE (SELECT n FROM bad) = 0
