-- File-safe label of each assignment name.
SELECT course_code, term, assignment_order,
       regexp_replace(regexp_replace(assignment_name, '[^A-Za-z0-9]+', '_', 'g'), '^_|_$', '', 'g') AS slug
FROM assignments
