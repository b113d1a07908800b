-- Assignment means of the base and composite metrics.
SELECT CASE WHEN metric IN ('analytic', 'tone', 'perception', 'insight', 'cause', 'allure', 'curiosity', 'prosocial') THEN 'base' ELSE 'composite' END AS family,
       assignment_order, short_name, metric, metric_label, mean
FROM {{describe_metrics}}
