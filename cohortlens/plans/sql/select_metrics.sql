-- The requested metrics (8 base, then 4 composites) that are available, in requested order.
WITH req AS (
  SELECT * FROM (VALUES ('analytic', 1), ('tone', 2), ('perception', 3), ('insight', 4), ('cause', 5),
    ('allure', 6), ('curiosity', 7), ('prosocial', 8), ('thinking', 9), ('social_leadership', 10),
    ('work_lifestyle', 11), ('experiential', 12)) v(metric, k)
)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, metric
FROM req WHERE metric IN (SELECT metric FROM {{_metric_columns}})
