-- Assignment means standardised within each metric by the sample SD of the means.
SELECT assignment_order, assignment_name, metric, mean,
       CASE WHEN stddev_samp(mean) OVER (PARTITION BY metric) > 0
            THEN (mean - avg(mean) OVER (PARTITION BY metric)) / stddev_samp(mean) OVER (PARTITION BY metric) END AS z_mean
FROM {{describe_metrics}}
