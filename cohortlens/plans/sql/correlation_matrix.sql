-- The correlation square: one row per analysed metric, one column per analysed metric.
SELECT metric_x AS metric,
       max(CASE WHEN metric_y = 'analytic' THEN r END) AS analytic,
       max(CASE WHEN metric_y = 'tone' THEN r END) AS tone,
       max(CASE WHEN metric_y = 'perception' THEN r END) AS perception,
       max(CASE WHEN metric_y = 'insight' THEN r END) AS insight,
       max(CASE WHEN metric_y = 'cause' THEN r END) AS cause,
       max(CASE WHEN metric_y = 'allure' THEN r END) AS allure,
       max(CASE WHEN metric_y = 'curiosity' THEN r END) AS curiosity,
       max(CASE WHEN metric_y = 'prosocial' THEN r END) AS prosocial,
       max(CASE WHEN metric_y = 'thinking' THEN r END) AS thinking,
       max(CASE WHEN metric_y = 'social_leadership' THEN r END) AS social_leadership,
       max(CASE WHEN metric_y = 'work_lifestyle' THEN r END) AS work_lifestyle,
       max(CASE WHEN metric_y = 'experiential' THEN r END) AS experiential
FROM {{correlation_long}}
GROUP BY metric_x
