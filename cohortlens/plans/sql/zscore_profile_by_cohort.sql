-- Assignment means standardised within each cohort and metric.
SELECT course_code, term, assignment_order, metric, mean,
       CASE WHEN stddev_samp(mean) OVER (PARTITION BY course_code, term, metric) > 0
            THEN (mean - avg(mean) OVER (PARTITION BY course_code, term, metric)) / stddev_samp(mean) OVER (PARTITION BY course_code, term, metric) END AS z_mean
FROM {{describe_metrics_by_cohort}}
