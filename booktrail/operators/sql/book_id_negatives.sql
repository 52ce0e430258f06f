-- Book ids that are not optionally signed integers, or are below zero.
SELECT DISTINCT load_id, line_no, book_id FROM book_feed
WHERE NOT COALESCE(regexp_full_match(trim(book_id, ' '), '[+-]?[0-9]+'), false)
   OR (starts_with(trim(book_id, ' '), '-') AND regexp_matches(trim(book_id, ' '), '[1-9]'))
