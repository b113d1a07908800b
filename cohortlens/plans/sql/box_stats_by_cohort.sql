-- Quartiles, whiskers and outlier counts per cohort, base metric and assignment name.
WITH l AS (SELECT course_code, term, metric, assignment_name, value FROM {{melt_metrics}} WHERE metric IN ('analytic', 'tone', 'perception', 'insight', 'cause', 'allure', 'curiosity', 'prosocial')),
g AS (SELECT course_code, term, metric, assignment_name, count(*) AS n FROM l GROUP BY course_code, term, metric, assignment_name),
ok AS (SELECT course_code, term, metric FROM g GROUP BY course_code, term, metric HAVING sum(n) >= 6 AND count(*) >= 2),
d AS (
  SELECT l.* FROM l JOIN g ON l.course_code = g.course_code AND l.term = g.term
   AND l.metric = g.metric AND l.assignment_name = g.assignment_name
  JOIN ok ON l.course_code = ok.course_code AND l.term = ok.term AND l.metric = ok.metric
  WHERE g.n > 1
),
q AS (
  SELECT course_code, term, metric, assignment_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM d GROUP BY course_code, term, metric, assignment_name
),
wh AS (
  SELECT d.course_code, d.term, d.metric, d.assignment_name,
         min(CASE WHEN d.value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN d.value END) AS lower,
         max(CASE WHEN d.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN d.value END) AS upper
  FROM d JOIN q ON d.course_code = q.course_code AND d.term = q.term
   AND d.metric = q.metric AND d.assignment_name = q.assignment_name
  GROUP BY d.course_code, d.term, d.metric, d.assignment_name
)
SELECT q.course_code, q.term, q.metric, q.assignment_name, q.q1, q.median, q.q3, wh.lower, wh.upper,
       sum(CASE WHEN d.value < wh.lower OR d.value > wh.upper THEN 1 ELSE 0 END) AS n_outliers
FROM q JOIN wh ON q.course_code = wh.course_code AND q.term = wh.term
 AND q.metric = wh.metric AND q.assignment_name = wh.assignment_name
JOIN d ON d.course_code = q.course_code AND d.term = q.term AND d.metric = q.metric AND d.assignment_name = q.assignment_name
GROUP BY q.course_code, q.term, q.metric, q.assignment_name, q.q1, q.median, q.q3, wh.lower, wh.upper
