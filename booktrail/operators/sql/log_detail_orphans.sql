-- Details that point to no header.
SELECT error_log_id, error_description FROM audit_error_values
WHERE error_log_id NOT IN (SELECT error_log_id FROM audit_errors)
