-- One row per staged catalogue line with the number of copies delivered.
SELECT load_id, line_no, ANY_VALUE(book_id) AS book_id, ANY_VALUE(title) AS title, ANY_VALUE(author) AS author,
       ANY_VALUE(genre) AS genre, ANY_VALUE(descr) AS descr, ANY_VALUE(country) AS country,
       ANY_VALUE(netto_value) AS netto_value, ANY_VALUE(vat) AS vat, ANY_VALUE(brutto_value) AS brutto_value,
       COUNT(*) AS copies
FROM book_feed GROUP BY load_id, line_no
