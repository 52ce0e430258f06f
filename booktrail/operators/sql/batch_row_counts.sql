-- Lines per delivered load, as delivered and distinct.
WITH c AS (
  SELECT load_id, 'books' AS kind, 'rows' AS layout, COUNT(*) AS d, COUNT(DISTINCT line_no) AS n FROM book_feed GROUP BY load_id
  UNION ALL
  SELECT load_id, 'sales', 'rows', COUNT(*), COUNT(DISTINCT line_no) FROM sale_feed GROUP BY load_id
  UNION ALL
  SELECT load_id, NULL, 'lines', COUNT(*), COUNT(*) FROM feed_lines
  WHERE line_no <> 1 AND octet_length(raw) > 0 AND raw <> '\x0D'::BLOB GROUP BY load_id)
SELECT b.load_id, b.kind, b.layout, COALESCE(c.d, 0) AS delivered_rows, COALESCE(c.n, 0) AS distinct_lines,
       COALESCE(c.d, 0) = 0 AS is_empty
FROM load_batches b LEFT JOIN c ON b.load_id = c.load_id AND b.layout = c.layout AND (c.kind IS NULL OR c.kind = b.kind)
