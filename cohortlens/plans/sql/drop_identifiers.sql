-- Accumulated submissions without original ids, file names or source paths.
SELECT course_code, term, assignment_order, assignment_name, short_name, due_date, exam_mapping_note, segment_count, wc, analytic, tone, perception, insight, cause, allure, curiosity, prosocial, cognition, clout, social, lifestyle, work, space, cogproc, authentic, anon_student_id, thinking, social_leadership, work_lifestyle, experiential FROM {{_named}}
