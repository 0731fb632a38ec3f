SELECT dq_flags, count(*) AS row_count FROM $row_flags GROUP BY ALL
