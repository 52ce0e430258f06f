WITH bought AS (SELECT DISTINCT client_name, client_nip, book_id FROM sale_facts),
     total AS (SELECT count(*) AS n FROM (SELECT DISTINCT client_name, client_nip FROM sale_facts)),
     buyers AS (SELECT book_id, count(*) AS buyers FROM bought GROUP BY book_id),
     pairs AS (
         SELECT a.book_id, b.book_id AS other_book_id, count(*) AS clients
         FROM bought a JOIN bought b USING (client_name, client_nip)
         WHERE a.book_id <> b.book_id
         GROUP BY ALL)
SELECT p.book_id, p.other_book_id, p.clients,
       p.clients / x.buyers AS confidence,
       p.clients * n / (x.buyers * y.buyers) AS lift
FROM pairs p
JOIN buyers x ON x.book_id = p.book_id
JOIN buyers y ON y.book_id = p.other_book_id
CROSS JOIN total
WHERE 100 * p.clients >= n
