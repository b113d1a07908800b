-- Accumulated submissions per assignment.
WITH acc AS {{accumulate_segments}}
SELECT a.course_code, a.term, a.assignment_order, a.assignment_name, c.short_name, count(*) AS n_texts
FROM acc a JOIN (SELECT DISTINCT course_code, term, assignment_order, assignment_name, short_name FROM assignments) c
  ON a.course_code = c.course_code AND a.term = c.term AND a.assignment_order = c.assignment_order
 AND a.assignment_name = c.assignment_name
GROUP BY a.course_code, a.term, a.assignment_order, a.assignment_name, c.short_name
