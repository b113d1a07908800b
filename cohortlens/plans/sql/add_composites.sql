-- Composite metrics per accumulated submission.
SELECT course_code, term, assignment_order, filename, thinking, social_leadership, work_lifestyle, experiential FROM {{_named}}
