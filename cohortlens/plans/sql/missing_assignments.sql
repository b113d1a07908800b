-- Catalogue assignments without a matching export.
SELECT course_code, term, assignment_order, assignment_name, short_name, file_pattern
FROM {{match_files}} m
WHERE path IS NULL
