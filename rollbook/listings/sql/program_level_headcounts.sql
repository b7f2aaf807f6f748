SELECT program_id, student_level, count(*) AS student_count FROM students GROUP BY ALL
