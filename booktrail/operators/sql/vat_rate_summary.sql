-- Per tax rate: totals, recorded against recomputed tax, and gross mismatches.
SELECT vat, COUNT(*) AS sales, CAST(SUM(netto_value) AS DECIMAL(38,2)) AS netto_total,
       CAST(SUM(brutto_value) AS DECIMAL(38,2)) AS brutto_total,
       CAST(SUM(brutto_value) - SUM(netto_value) AS DECIMAL(38,2)) AS tax_recorded,
       CAST(SUM(ROUND(netto_value * vat, 2)) AS DECIMAL(38,2)) AS tax_expected,
       COUNT(*) FILTER (WHERE brutto_value <> ROUND(netto_value * (1 + vat), 2)) AS mismatched_rows
FROM sale_facts GROUP BY vat
