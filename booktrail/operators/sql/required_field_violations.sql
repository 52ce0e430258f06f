-- Required fields NULL or blank, optional fields NULL, per distinct staged line.
WITH b AS (SELECT load_id, line_no, c.name AS column_name, c.v, c.name IN ('genre', 'descr') AS optional
           FROM book_feed, LATERAL (SELECT UNNEST([
             {'name':'book_id','v':book_id},{'name':'title','v':title},{'name':'author','v':author},
             {'name':'genre','v':genre},{'name':'descr','v':descr},{'name':'country','v':country},
             {'name':'netto_value','v':netto_value},{'name':'vat','v':vat},{'name':'brutto_value','v':brutto_value}]) AS c)),
s AS (SELECT load_id, line_no, c.name AS column_name, c.v, false AS optional
      FROM sale_feed, LATERAL (SELECT UNNEST([
        {'name':'sales_id','v':sales_id},{'name':'sale_date','v':sale_date},{'name':'client_name','v':client_name},
        {'name':'client_nip','v':client_nip},{'name':'book_id','v':book_id},{'name':'quantity_sold','v':quantity_sold},
        {'name':'unit_price','v':unit_price},{'name':'netto_value','v':netto_value},{'name':'brutto_value','v':brutto_value}]) AS c)),
u AS (SELECT 'book_feed' AS table_name, * FROM b UNION ALL SELECT 'sale_feed', * FROM s)
SELECT DISTINCT table_name, load_id, line_no, column_name,
       CASE WHEN v IS NULL THEN 'null' ELSE 'blank' END AS problem
FROM u WHERE v IS NULL OR (NOT optional AND trim(v, ' ') = '')
