-- Staged sales whose book is not in the catalogue as it stood at their load's arrival.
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
          ON f.load_id = c.book_load_id AND rtrim(f.book_id, ' ') = c.book_key)
SELECT l.load_id, l.line_no, l.book_id FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.load_id = l.load_id AND c.book_key = l.book_key)
