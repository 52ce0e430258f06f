-- Sales ids that are not optionally signed integers, or are below zero.
SELECT DISTINCT load_id, line_no, sales_id FROM sale_feed
WHERE NOT COALESCE(regexp_full_match(trim(sales_id, ' '), '[+-]?[0-9]+'), false)
   OR (starts_with(trim(sales_id, ' '), '-') AND regexp_matches(trim(sales_id, ' '), '[1-9]'))
