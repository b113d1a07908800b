-- Per exam question and student: mean composites over the mapped source assignments.
SELECT q.course_code, q.term, q.question, n.anon_student_id, avg(thinking) AS thinking, avg(social_leadership) AS social_leadership, avg(work_lifestyle) AS work_lifestyle, avg(experiential) AS experiential, count(*) AS n_sources
FROM {{question_sources}} q
JOIN {{_named}} n ON n.course_code = q.course_code AND n.term = q.term AND n.short_name = q.source
GROUP BY q.course_code, q.term, q.question, n.anon_student_id
