-- Long (submission, metric, value) rows of the 12 analysed metrics, NULL values dropped.
SELECT course_code, term, assignment_order, assignment_name, short_name, due_date, exam_mapping_note, anon_student_id, segment_count, wc, metric, value,
       CASE metric WHEN 'analytic' THEN 'Analytic' WHEN 'tone' THEN 'Tone' WHEN 'perception' THEN 'Perception' WHEN 'insight' THEN 'Insight' WHEN 'cause' THEN 'Cause' WHEN 'allure' THEN 'Allure' WHEN 'curiosity' THEN 'Curiosity' WHEN 'prosocial' THEN 'Prosocial' WHEN 'thinking' THEN 'Thinking' WHEN 'social_leadership' THEN 'Social Leadership' WHEN 'work_lifestyle' THEN 'Work & Lifestyle' WHEN 'experiential' THEN 'Experiential' END AS metric_label
FROM (UNPIVOT (SELECT course_code, term, assignment_order, assignment_name, short_name, due_date, exam_mapping_note, anon_student_id, segment_count, wc, analytic, tone, perception, insight, cause, allure, curiosity, prosocial, thinking, social_leadership, work_lifestyle, experiential FROM {{_named}})
      ON analytic, tone, perception, insight, cause, allure, curiosity, prosocial, thinking, social_leadership, work_lifestyle, experiential INTO NAME metric VALUE value)
