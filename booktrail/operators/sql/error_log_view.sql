-- Each header with each of its logged values.
SELECT h.error_log_id, h.error_description, h.error_date, h.username, h.hostname, d.error_description AS logged_value
FROM audit_errors h LEFT JOIN audit_error_values d USING (error_log_id)
