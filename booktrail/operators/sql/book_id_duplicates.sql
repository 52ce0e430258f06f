-- Book ids on two or more distinct lines of one books load.
SELECT load_id, book_id, COUNT(*) AS lines
FROM (SELECT DISTINCT load_id, line_no, rtrim(book_id, ' ') AS book_id FROM book_feed)
GROUP BY load_id, book_id HAVING COUNT(*) >= 2
