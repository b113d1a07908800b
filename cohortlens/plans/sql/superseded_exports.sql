-- Listed exports no assignment uses, with the reason and their row count.
WITH chosen AS (SELECT DISTINCT path FROM {{match_files}} WHERE path IS NOT NULL),
u AS (
  SELECT path, course_code, term, regexp_extract(path, '[^/]*$') AS name
  FROM score_files WHERE path NOT IN (SELECT path FROM chosen)
),
hit AS (
  SELECT DISTINCT u.path
  FROM u JOIN (SELECT DISTINCT course_code, term, file_pattern FROM assignments) a
    ON u.course_code = a.course_code AND u.term = a.term
  WHERE regexp_matches(u.name, a.file_pattern, 'i')
),
n AS (SELECT source_path AS path, count(*) AS n_rows FROM score_segments GROUP BY source_path)
SELECT u.path, u.course_code, u.term,
       CASE WHEN starts_with(u.name, '~$') THEN 'lock'
            WHEN NOT lower(u.name) LIKE '%.csv' THEN 'not_csv'
            WHEN u.path IN (SELECT path FROM hit) THEN 'older'
            ELSE 'unmatched' END AS reason,
       coalesce(n.n_rows, 0) AS n_rows
FROM u LEFT JOIN n ON u.path = n.path
