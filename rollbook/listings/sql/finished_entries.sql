SELECT * FROM enrollments WHERE grade_id <> 9
