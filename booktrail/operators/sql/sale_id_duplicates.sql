-- Sales ids on two or more distinct lines of one sales load.
SELECT load_id, sales_id, COUNT(*) AS lines
FROM (SELECT DISTINCT load_id, line_no, rtrim(sales_id, ' ') AS sales_id FROM sale_feed)
GROUP BY load_id, sales_id HAVING COUNT(*) >= 2
