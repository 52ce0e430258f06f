-- Names with several tax numbers and tax numbers with several names.
WITH r AS (SELECT client_name, client_nip FROM sale_feed WHERE trim(client_name, ' ') <> '')
SELECT 'name' AS kind, client_name AS value, list_sort(list(DISTINCT client_nip)) AS variants, COUNT(*) AS rows
FROM r GROUP BY client_name HAVING COUNT(DISTINCT client_nip) >= 2
UNION ALL
SELECT 'nip', client_nip, list_sort(list(DISTINCT client_name)), COUNT(*)
FROM r GROUP BY client_nip HAVING COUNT(DISTINCT client_name) >= 2
