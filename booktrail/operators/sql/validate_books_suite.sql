-- First failing books rule per staged books load, its line count and sorted logged values.
WITH lines AS (SELECT DISTINCT *, rtrim(book_id, ' ') AS book_key FROM book_feed),
flags AS (SELECT *, COUNT(*) OVER (PARTITION BY load_id, book_key) >= 2 AS r2,
                 NOT COALESCE(regexp_full_match(trim(book_id, ' '), '[+-]?[0-9]+'), false)
                   OR (starts_with(trim(book_id, ' '), '-') AND regexp_matches(trim(book_id, ' '), '[1-9]')) AS r3
          FROM lines),
fails AS (SELECT load_id, 2 AS rule, book_key AS value FROM flags WHERE r2
          UNION ALL SELECT load_id, 3, book_key FROM flags WHERE r3),
firsts AS (SELECT load_id, MIN(rule) AS rule FROM fails GROUP BY load_id)
SELECT l.load_id,
       CASE f.rule WHEN 2 THEN 'books_unique_id' WHEN 3 THEN 'books_nonnegative_id' END AS first_failed_rule,
       CAST(COALESCE((SELECT COUNT(*) FROM fails x WHERE x.load_id = l.load_id AND x.rule = f.rule), 0) AS BIGINT) AS violating_lines,
       COALESCE((SELECT list_sort(list(DISTINCT x.value)) FROM fails x WHERE x.load_id = l.load_id AND x.rule = f.rule),
                CAST([] AS VARCHAR[])) AS logged_values
FROM (SELECT DISTINCT load_id FROM book_feed) l LEFT JOIN firsts f USING (load_id)
