-- Staged values longer than their staging column, per distinct line and column.
WITH w(table_name, column_name, width) AS (VALUES
  ('book_feed','book_id',50),('book_feed','title',100),('book_feed','author',100),('book_feed','genre',100),
  ('book_feed','descr',100),('book_feed','country',50),('book_feed','netto_value',50),('book_feed','vat',50),
  ('book_feed','brutto_value',50),
  ('sale_feed','sales_id',50),('sale_feed','sale_date',10),('sale_feed','client_name',50),('sale_feed','client_nip',20),
  ('sale_feed','book_id',50),('sale_feed','quantity_sold',50),('sale_feed','unit_price',50),('sale_feed','netto_value',50),
  ('sale_feed','brutto_value',50)),
b AS (UNPIVOT (SELECT load_id, line_no, book_id, title, author, genre, descr, country, netto_value, vat, brutto_value FROM book_feed)
      ON book_id, title, author, genre, descr, country, netto_value, vat, brutto_value INTO NAME column_name VALUE v),
s AS (UNPIVOT (SELECT load_id, line_no, sales_id, sale_date, client_name, client_nip, book_id, quantity_sold, unit_price, netto_value, brutto_value FROM sale_feed)
      ON sales_id, sale_date, client_name, client_nip, book_id, quantity_sold, unit_price, netto_value, brutto_value INTO NAME column_name VALUE v),
u AS (SELECT 'book_feed' AS table_name, * FROM b UNION ALL SELECT 'sale_feed', * FROM s)
SELECT DISTINCT u.table_name, load_id, line_no, u.column_name, CAST(length(v) AS INTEGER) AS length
FROM u JOIN w ON u.table_name = w.table_name AND u.column_name = w.column_name
WHERE length(v) > w.width
