SELECT offering_id, course_id, year, semester, term_type
FROM offerings
JOIN terms USING (term_id)
ORDER BY start_date NULLS FIRST, end_date NULLS FIRST, offering_id
