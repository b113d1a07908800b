-- Student id of each scored file name: the prefix before the first '_' or '.', else the whole name.
SELECT filename, coalesce(nullif(regexp_extract(filename, '^[^_.]+'), ''), filename) AS original_student_id
FROM (SELECT DISTINCT filename FROM score_segments WHERE filename IS NOT NULL)
