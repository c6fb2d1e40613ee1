-- uses: dq_not_null, dq_uniqueness, dq_accepted_values, dq_relationships
SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM (
    SELECT model, column_name, 'not_null' AS kind, severity, failures FROM dq_not_null
    UNION ALL
    SELECT model, column_name, if(column_name LIKE '%,%', 'unique_combination', 'unique'),
        'error', failures
    FROM dq_uniqueness
    UNION ALL
    SELECT model, column_name, 'accepted_values', 'error', failures FROM dq_accepted_values
    UNION ALL
    SELECT model, column_name, 'relationships', 'error', failures FROM dq_relationships
)
