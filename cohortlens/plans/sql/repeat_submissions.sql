-- Students with more than one scored file for one assignment.
SELECT course_code, term, assignment_order, original_student_id, count(*) AS n_files,
       list(filename ORDER BY filename) AS filenames
FROM {{accumulate_segments}}
GROUP BY course_code, term, assignment_order, original_student_id
HAVING count(*) >= 2
