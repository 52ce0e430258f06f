-- The ten clients with the largest gross total.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY brutto_total DESC, client_name, client_nip) AS INTEGER) AS rank,
       client_name, client_nip, brutto_total, sales
FROM (SELECT client_name, client_nip, CAST(SUM(brutto_value) AS DECIMAL(38,2)) AS brutto_total, COUNT(*) AS sales
      FROM sale_facts GROUP BY client_name, client_nip)
QUALIFY rank <= 10
