-- NULL or repeated primary keys of the fact table and the error log headers.
SELECT 'sale_facts' AS table_name, sales_id AS key_value, COUNT(*) AS occurrences FROM sale_facts
GROUP BY sales_id HAVING sales_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'audit_errors', CAST(error_log_id AS VARCHAR), COUNT(*) FROM audit_errors
GROUP BY error_log_id HAVING error_log_id IS NULL OR COUNT(*) > 1
