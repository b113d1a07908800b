-- Display label of each metric column and composite: fixed labels, else title case.
SELECT metric,
       CASE metric WHEN 'analytic' THEN 'Analytic' WHEN 'tone' THEN 'Tone' WHEN 'perception' THEN 'Perception'
         WHEN 'insight' THEN 'Insight' WHEN 'cause' THEN 'Cause' WHEN 'allure' THEN 'Allure'
         WHEN 'curiosity' THEN 'Curiosity' WHEN 'prosocial' THEN 'Prosocial' WHEN 'cognition' THEN 'Cognition'
         WHEN 'cogproc' THEN 'Cognition' WHEN 'clout' THEN 'Clout' WHEN 'social' THEN 'Social'
         WHEN 'lifestyle' THEN 'Lifestyle' WHEN 'work' THEN 'Work' WHEN 'space' THEN 'Space'
         WHEN 'thinking' THEN 'Thinking' WHEN 'social_leadership' THEN 'Social Leadership'
         WHEN 'work_lifestyle' THEN 'Work & Lifestyle' WHEN 'experiential' THEN 'Experiential'
         ELSE upper(substr(metric, 1, 1)) || lower(substr(metric, 2)) END AS metric_label
FROM {{_metric_columns}}
