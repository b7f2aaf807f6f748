SELECT term_id, 100 * avg(CAST(quality_point >= 2 AS INTEGER)) AS pass_percent
FROM enrollments
JOIN offerings USING (offering_id)
JOIN terms USING (term_id)
JOIN grades USING (grade_id)
GROUP BY term_id
