-- Current catalogue: per book id, its line from the latest load holding it.
SELECT rtrim(f.book_id, ' ') AS book_id, f.title, f.author, f.genre, f.descr, f.country, f.netto_value, f.vat,
       f.brutto_value, f.load_id, f.line_no
FROM book_feed f LEFT JOIN load_batches b USING (load_id)
QUALIFY ROW_NUMBER() OVER (PARTITION BY rtrim(f.book_id, ' ')
                           ORDER BY b.received_at DESC NULLS LAST, f.load_id DESC, f.line_no DESC) = 1
