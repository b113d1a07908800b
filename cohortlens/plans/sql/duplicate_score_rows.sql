-- Score rows occurring more than once, identical in every column.
SELECT source_path, filename, segment, wc, count(*) AS copies
FROM score_segments
GROUP BY source_path, filename, segment, wc, analytic, tone, perception, insight, cause, allure, curiosity, prosocial, cognition, clout, social, lifestyle, work, space, cogproc, authentic
HAVING count(*) >= 2
