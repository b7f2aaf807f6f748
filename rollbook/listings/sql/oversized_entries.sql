SELECT * FROM enrollments WHERE credits > 6
