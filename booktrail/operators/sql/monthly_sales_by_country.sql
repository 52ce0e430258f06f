-- Sales, quantity, net, gross and tax per sale_month and book country.
SELECT sale_month, country, COUNT(*) AS sales,
       SUM(CASE WHEN regexp_full_match(quantity_sold, '[+-]?[0-9]+') THEN TRY_CAST(quantity_sold AS BIGINT) END) AS quantity,
       CAST(SUM(netto_value) AS DECIMAL(38,2)) AS netto_total,
       CAST(SUM(brutto_value) AS DECIMAL(38,2)) AS brutto_total,
       CAST(SUM(brutto_value) - SUM(netto_value) AS DECIMAL(38,2)) AS tax_total
FROM sale_facts GROUP BY sale_month, country
