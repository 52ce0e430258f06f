-- Per country and sales day: the day's gross and the 30-day moving total.
SELECT country, sale_date, day_brutto,
       CAST(SUM(day_brutto) OVER (PARTITION BY country ORDER BY sale_date
            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS rolling_30d_brutto
FROM (SELECT country, sale_date, CAST(SUM(brutto_value) AS DECIMAL(38,2)) AS day_brutto FROM sale_facts GROUP BY ALL)
