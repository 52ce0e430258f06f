-- Each fact row as one tab-separated line in export column order.
SELECT sales_id, concat_ws(chr(9), country, sale_month, strftime(sale_date, '%Y-%m-%d'), sales_id, client_name, client_nip, book_id, quantity_sold, CAST(unit_price AS VARCHAR), CAST(netto_value AS VARCHAR), CAST(vat AS VARCHAR), CAST(brutto_value AS VARCHAR)) AS line FROM sale_facts
