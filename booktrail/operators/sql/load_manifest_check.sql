-- Staged and raw rows checked against the load manifest.
WITH t AS (SELECT 'book_feed' AS table_name, load_id, COUNT(*) AS rows, 'books' AS kind, 'rows' AS layout FROM book_feed GROUP BY load_id
           UNION ALL SELECT 'sale_feed', load_id, COUNT(*), 'sales', 'rows' FROM sale_feed GROUP BY load_id
           UNION ALL SELECT 'feed_lines', load_id, COUNT(*), NULL, 'lines' FROM feed_lines GROUP BY load_id)
SELECT t.table_name, t.load_id,
       CASE WHEN b.load_id IS NULL THEN 'unknown_load' ELSE 'wrong_load' END AS problem, t.rows
FROM t LEFT JOIN load_batches b USING (load_id)
WHERE b.load_id IS NULL OR b.layout IS DISTINCT FROM t.layout OR (t.kind IS NOT NULL AND b.kind IS DISTINCT FROM t.kind)
UNION ALL
SELECT x.table_name, b.load_id, 'no_rows', 0 FROM load_batches b
JOIN (VALUES ('book_feed', 'books', 'rows'), ('sale_feed', 'sales', 'rows'), ('feed_lines', NULL, 'lines')) x(table_name, kind, layout)
  ON b.layout = x.layout AND (x.kind IS NULL OR b.kind = x.kind)
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.table_name = x.table_name AND t.load_id = b.load_id)
