-- Late sales per load and month of sale, with their net value.
WITH l AS (SELECT DISTINCT s.load_id, s.line_no, s.sale_date, s.netto_value, b.as_of
           FROM sale_feed s JOIN load_batches b USING (load_id)),
d AS (SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS d FROM l)
SELECT load_id, strftime(d, '%Y%m') AS sale_month, COUNT(*) AS late_lines,
       CAST(SUM(CASE WHEN regexp_full_match(netto_value, '[0-9]+(\.[0-9]{1,2})?')
                     THEN TRY_CAST(netto_value AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS late_netto
FROM d WHERE d < as_of - INTERVAL 30 DAYS GROUP BY ALL
