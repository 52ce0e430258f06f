-- Daily gross of first-arriving valid sales, dropping those dated before their load's watermark
-- (latest valid first-arrival date of all earlier loads minus 30 days).
WITH lines AS (SELECT s.*, rtrim(s.sales_id, ' ') AS sid_key, b.received_at
               FROM sale_feed s LEFT JOIN load_batches b USING (load_id)),
firsts AS (SELECT * FROM lines
           QUALIFY ROW_NUMBER() OVER (PARTITION BY sid_key ORDER BY received_at NULLS FIRST, load_id, line_no) = 1),
valid AS (SELECT load_id, received_at,
                 CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS d,
                 CAST(brutto_value AS DECIMAL(18,2)) AS g
          FROM firsts
          WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
            AND regexp_full_match(brutto_value, '[0-9]+(\.[0-9]{1,2})?')),
per_load AS (SELECT load_id, received_at, MAX(d) AS top FROM valid GROUP BY load_id, received_at),
marks AS (SELECT load_id, MAX(top) OVER (ORDER BY received_at, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          - INTERVAL 30 DAYS AS wm FROM per_load)
SELECT v.d AS sale_date, COUNT(*) AS lines, CAST(SUM(v.g) AS DECIMAL(38,2)) AS brutto_total
FROM valid v JOIN marks m USING (load_id)
WHERE m.wm IS NULL OR v.d >= m.wm
GROUP BY v.d
