-- Metric columns: numeric columns of score_segments other than segment and wc, plus the composites.
SELECT column_name AS metric, ordinal_position AS k
FROM information_schema.columns
WHERE table_name = 'score_segments' AND column_name NOT IN ('segment', 'wc')
  AND (data_type IN ('DOUBLE', 'FLOAT', 'REAL', 'TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT')
       OR data_type LIKE 'DECIMAL%')
UNION ALL
SELECT * FROM (VALUES ('thinking', 1001), ('social_leadership', 1002), ('work_lifestyle', 1003), ('experiential', 1004)) v(metric, k)
