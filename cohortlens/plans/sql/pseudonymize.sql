-- Id map: 'Student n', n the dense rank of the original id within the cohort (binary order).
SELECT DISTINCT course_code, term, original_student_id, anon_student_id FROM {{_named}}
