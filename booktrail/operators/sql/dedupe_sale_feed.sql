-- One row per staged sales line with the number of copies delivered.
SELECT load_id, line_no, ANY_VALUE(sales_id) AS sales_id, ANY_VALUE(sale_date) AS sale_date,
       ANY_VALUE(client_name) AS client_name, ANY_VALUE(client_nip) AS client_nip, ANY_VALUE(book_id) AS book_id,
       ANY_VALUE(quantity_sold) AS quantity_sold, ANY_VALUE(unit_price) AS unit_price,
       ANY_VALUE(netto_value) AS netto_value, ANY_VALUE(brutto_value) AS brutto_value, COUNT(*) AS copies
FROM sale_feed GROUP BY load_id, line_no
