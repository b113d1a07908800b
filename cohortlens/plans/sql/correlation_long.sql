-- Pearson r of every ordered pair of analysed metrics over submissions where both are present.
WITH t AS (SELECT row_number() OVER () AS rid, * FROM {{_named}}),
l AS (UNPIVOT (SELECT rid, analytic, tone, perception, insight, cause, allure, curiosity, prosocial, thinking, social_leadership, work_lifestyle, experiential FROM t) ON analytic, tone, perception, insight, cause, allure, curiosity, prosocial, thinking, social_leadership, work_lifestyle, experiential INTO NAME metric VALUE value),
s AS (
  SELECT x.metric AS metric_x, y.metric AS metric_y, count(*) AS n,
         regr_sxx(y.value, x.value) AS sxx, regr_syy(y.value, x.value) AS syy, regr_sxy(y.value, x.value) AS sxy
  FROM l x JOIN l y ON x.rid = y.rid GROUP BY x.metric, y.metric
),
ms AS (SELECT * FROM (VALUES ('analytic', 0), ('tone', 1), ('perception', 2), ('insight', 3), ('cause', 4), ('allure', 5), ('curiosity', 6), ('prosocial', 7), ('thinking', 8), ('social_leadership', 9), ('work_lifestyle', 10), ('experiential', 11)) v(metric, pos))
SELECT a.metric AS metric_x, b.metric AS metric_y,
       CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN
            CASE WHEN a.metric = b.metric THEN 1.0 ELSE greatest(-1.0, least(1.0, s.sxy / sqrt(s.sxx * s.syy))) END
       END AS r,
       CASE a.metric WHEN 'analytic' THEN 'Analytic' WHEN 'tone' THEN 'Tone' WHEN 'perception' THEN 'Perception' WHEN 'insight' THEN 'Insight' WHEN 'cause' THEN 'Cause' WHEN 'allure' THEN 'Allure' WHEN 'curiosity' THEN 'Curiosity' WHEN 'prosocial' THEN 'Prosocial' WHEN 'thinking' THEN 'Thinking' WHEN 'social_leadership' THEN 'Social Leadership' WHEN 'work_lifestyle' THEN 'Work & Lifestyle' WHEN 'experiential' THEN 'Experiential' END AS label_x,
       CASE b.metric WHEN 'analytic' THEN 'Analytic' WHEN 'tone' THEN 'Tone' WHEN 'perception' THEN 'Perception' WHEN 'insight' THEN 'Insight' WHEN 'cause' THEN 'Cause' WHEN 'allure' THEN 'Allure' WHEN 'curiosity' THEN 'Curiosity' WHEN 'prosocial' THEN 'Prosocial' WHEN 'thinking' THEN 'Thinking' WHEN 'social_leadership' THEN 'Social Leadership' WHEN 'work_lifestyle' THEN 'Work & Lifestyle' WHEN 'experiential' THEN 'Experiential' END AS label_y
FROM ms a CROSS JOIN ms b
LEFT JOIN s ON s.metric_x = a.metric AND s.metric_y = b.metric
