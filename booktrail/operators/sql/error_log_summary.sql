-- Headers and logged values per message and UTC day.
WITH n AS (SELECT error_log_id, COUNT(*) AS n FROM audit_error_values GROUP BY error_log_id)
SELECT error_description, CAST(timezone('UTC', error_date) AS DATE) AS day, COUNT(*) AS headers,
       CAST(COALESCE(SUM(n.n), 0) AS BIGINT) AS logged_values
FROM audit_errors h LEFT JOIN n USING (error_log_id) GROUP BY ALL
