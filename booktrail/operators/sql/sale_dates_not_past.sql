-- Staged sales dated on or after their load's run date, compared as text.
SELECT DISTINCT s.load_id, s.line_no, s.sale_date, b.as_of
FROM sale_feed s JOIN load_batches b USING (load_id)
WHERE s.sale_date >= strftime(b.as_of, '%Y-%m-%d')
