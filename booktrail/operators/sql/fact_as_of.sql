-- The fact table after applying, in order, the staged sales loads received up to the middle sales load's arrival.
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
quar AS (
  SELECT f.*, list_filter([
    CASE WHEN sales_id IS NULL OR trim(sales_id, ' ') = '' OR sale_date IS NULL OR trim(sale_date, ' ') = ''
           OR client_name IS NULL OR trim(client_name, ' ') = '' OR client_nip IS NULL OR trim(client_nip, ' ') = ''
           OR book_id IS NULL OR trim(book_id, ' ') = '' OR quantity_sold IS NULL OR trim(quantity_sold, ' ') = ''
           OR unit_price IS NULL OR trim(unit_price, ' ') = '' OR netto_value IS NULL OR trim(netto_value, ' ') = ''
           OR brutto_value IS NULL OR trim(brutto_value, ' ') = '' THEN 'required' END,
    CASE WHEN length(sales_id) > 50 OR length(sale_date) > 10 OR length(client_name) > 50 OR length(client_nip) > 20
           OR length(book_id) > 50 OR length(quantity_sold) > 50 OR length(unit_price) > 50
           OR length(netto_value) > 50 OR length(brutto_value) > 50 THEN 'width' END,
    CASE WHEN NOT COALESCE(regexp_full_match(trim(sales_id, ' '), '[0-9]+'), false) THEN 'id_format' END,
    CASE WHEN r2 THEN 'id_repeated' END,
    CASE WHEN NOT COALESCE(regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) < as_of, false) THEN 'date' END,
    CASE WHEN n_books <> 1 THEN 'book' END,
    CASE WHEN n_books > 0 AND r6 THEN 'price' END,
    CASE WHEN r7 THEN 'net' END,
    CASE WHEN n_books > 0 AND r8 THEN 'gross' END], lambda x: x IS NOT NULL) AS reasons
  FROM flags f),
kept AS (SELECT q.sid_key, q.received_at, q.load_id, q.sales_id, c.b_country AS country,
                substr(replace(q.sale_date, '-', ''), 1, 6) AS sale_month,
                CAST(try_strptime(q.sale_date, '%Y-%m-%d') AS DATE) AS sale_date,
                q.client_name, q.client_nip, q.book_id, q.quantity_sold,
                TRY_CAST(trim(q.unit_price, ' ') AS DECIMAL(18,2)) AS unit_price,
                TRY_CAST(trim(q.netto_value, ' ') AS DECIMAL(18,2)) AS netto_value,
                TRY_CAST(trim(c.b_vat, ' ') AS DECIMAL(18,2)) AS vat,
                TRY_CAST(trim(q.brutto_value, ' ') AS DECIMAL(18,2)) AS brutto_value
         FROM quar q JOIN cat c ON c.load_id = q.load_id AND c.book_key = q.book_key
         WHERE len(q.reasons) = 0),
cutoff AS (SELECT received_at AS t FROM (
             SELECT received_at, ROW_NUMBER() OVER (ORDER BY received_at) AS rn, COUNT(*) OVER () AS n
             FROM load_batches WHERE kind = 'sales' AND layout = 'rows') WHERE rn = (n - 1) // 2 + 1),
upto AS (SELECT * FROM kept WHERE received_at <= (SELECT t FROM cutoff)),
latest AS (SELECT * EXCLUDE (sid_key, received_at, load_id) FROM upto
           QUALIFY ROW_NUMBER() OVER (PARTITION BY sid_key ORDER BY received_at DESC, load_id DESC) = 1)
SELECT sales_id, country, sale_month, sale_date, client_name, client_nip, book_id, quantity_sold, unit_price,
       netto_value, vat, brutto_value
FROM sale_facts WHERE rtrim(sales_id, ' ') NOT IN (SELECT sid_key FROM upto)
UNION ALL SELECT * FROM latest
