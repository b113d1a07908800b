-- Descriptive statistics per assignment and metric, all cohorts together.
SELECT assignment_order, assignment_name, short_name, due_date, metric, any_value(metric_label) AS metric_label,
       count(*) AS n_texts, count(DISTINCT anon_student_id) AS n_students, avg(value) AS mean,
       quantile_cont(value, 0.5) AS median, stddev_samp(value) AS sd,
       quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, min(value) AS min, max(value) AS max
FROM {{melt_metrics}}
GROUP BY assignment_order, assignment_name, short_name, due_date, metric
