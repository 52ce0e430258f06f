-- Lines breaking each of the eight sales rules, per staged sales load.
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
flags AS (
  SELECT l.*,
         COUNT(*) OVER (PARTITION BY l.load_id, l.sid_key) >= 2 AS r2,
         NOT COALESCE(regexp_full_match(trim(l.sales_id, ' '), '[+-]?[0-9]+'), false)
           OR (starts_with(trim(l.sales_id, ' '), '-') AND regexp_matches(trim(l.sales_id, ' '), '[1-9]')) AS r3,
         COALESCE(l.sale_date >= strftime(l.as_of, '%Y-%m-%d'), false) AS r4,
         (SELECT COUNT(*) FROM cat c WHERE c.load_id = l.load_id AND c.book_key = l.book_key) AS n_books,
         COALESCE((SELECT bool_or(COALESCE(rtrim(l.unit_price, ' ') <> rtrim(c.b_netto, ' '), true)) FROM cat c
                   WHERE c.load_id = l.load_id AND c.book_key = l.book_key), false) AS r6,
         COALESCE(abs(CASE WHEN regexp_full_match(l.netto_value, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(l.netto_value, ' ') AS DECIMAL(24,8)) END - CAST(CASE WHEN regexp_full_match(l.unit_price, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(l.unit_price, ' ') AS DECIMAL(24,8)) END * CASE WHEN regexp_full_match(l.quantity_sold, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(l.quantity_sold, ' ') AS DECIMAL(24,8)) END AS DECIMAL(38,6))) > 0.001, true) AS r7,
         COALESCE((SELECT bool_or(COALESCE(CASE WHEN regexp_full_match(l.brutto_value, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(l.brutto_value, ' ') AS DECIMAL(24,8)) END <> TRY_CAST(ROUND(CASE WHEN regexp_full_match(l.netto_value, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(l.netto_value, ' ') AS DECIMAL(24,8)) END * (1 + CASE WHEN regexp_full_match(c.b_vat, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(trim(c.b_vat, ' ') AS DECIMAL(24,8)) END), 2) AS DECIMAL(18,2)), true))
                   FROM cat c WHERE c.load_id = l.load_id AND c.book_key = l.book_key), false) AS r8
  FROM lines l),
per AS (SELECT load_id, COUNT(*) FILTER (WHERE r2) AS c2, COUNT(*) FILTER (WHERE r3) AS c3,
               COUNT(*) FILTER (WHERE r4) AS c4, COUNT(*) FILTER (WHERE n_books = 0) AS c5,
               COUNT(*) FILTER (WHERE r6) AS c6, COUNT(*) FILTER (WHERE r7) AS c7, COUNT(*) FILTER (WHERE r8) AS c8
        FROM flags GROUP BY load_id),
loads AS (SELECT b.load_id, p.* EXCLUDE (load_id) FROM load_batches b LEFT JOIN per p USING (load_id)
          WHERE b.kind = 'sales' AND b.layout = 'rows')
SELECT load_id, CAST(r.rule AS INTEGER) AS rule, CAST(r.n AS BIGINT) AS violating_lines FROM loads,
  LATERAL (SELECT UNNEST([{'rule': 1, 'n': CASE WHEN c2 IS NULL THEN 1 ELSE 0 END},
                          {'rule': 2, 'n': COALESCE(c2, 0)}, {'rule': 3, 'n': COALESCE(c3, 0)},
                          {'rule': 4, 'n': COALESCE(c4, 0)}, {'rule': 5, 'n': COALESCE(c5, 0)},
                          {'rule': 6, 'n': COALESCE(c6, 0)}, {'rule': 7, 'n': COALESCE(c7, 0)},
                          {'rule': 8, 'n': COALESCE(c8, 0)}]) AS r)
