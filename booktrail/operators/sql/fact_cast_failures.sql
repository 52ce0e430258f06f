-- Staged sales values the fact table cannot type.
WITH s AS (SELECT load_id, line_no, c.name AS column_name, c.v AS value
           FROM sale_feed, LATERAL (SELECT UNNEST([
             {'name':'sale_date','v':sale_date},{'name':'unit_price','v':unit_price},
             {'name':'netto_value','v':netto_value},{'name':'brutto_value','v':brutto_value}]) AS c))
SELECT DISTINCT load_id, line_no, column_name, value FROM s
WHERE CASE WHEN column_name = 'sale_date'
           THEN NOT COALESCE(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND try_strptime(value, '%Y-%m-%d') IS NOT NULL, false)
           ELSE NOT COALESCE(regexp_full_match(value, '[0-9]{1,16}(\.[0-9]{1,2})?'), false) END
