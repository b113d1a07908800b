-- Accumulated submissions with pseudonyms and composites; original ids and file names still present.
WITH t AS {{tag_scores}},
a AS (
  SELECT course_code, term, assignment_order, assignment_name, short_name, due_date, exam_mapping_note, filename,
         coalesce(nullif(regexp_extract(filename, '^[^_.]+'), ''), filename) AS original_student_id,
         count(*) AS segment_count, coalesce(sum(wc), 0) AS wc,
         sum(CASE WHEN analytic IS NOT NULL AND wc > 0 THEN analytic * wc END)
           / CAST(sum(CASE WHEN analytic IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS analytic,
         sum(CASE WHEN tone IS NOT NULL AND wc > 0 THEN tone * wc END)
           / CAST(sum(CASE WHEN tone IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS tone,
         sum(CASE WHEN perception IS NOT NULL AND wc > 0 THEN perception * wc END)
           / CAST(sum(CASE WHEN perception IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS perception,
         sum(CASE WHEN insight IS NOT NULL AND wc > 0 THEN insight * wc END)
           / CAST(sum(CASE WHEN insight IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS insight,
         sum(CASE WHEN cause IS NOT NULL AND wc > 0 THEN cause * wc END)
           / CAST(sum(CASE WHEN cause IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS cause,
         sum(CASE WHEN allure IS NOT NULL AND wc > 0 THEN allure * wc END)
           / CAST(sum(CASE WHEN allure IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS allure,
         sum(CASE WHEN curiosity IS NOT NULL AND wc > 0 THEN curiosity * wc END)
           / CAST(sum(CASE WHEN curiosity IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS curiosity,
         sum(CASE WHEN prosocial IS NOT NULL AND wc > 0 THEN prosocial * wc END)
           / CAST(sum(CASE WHEN prosocial IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS prosocial,
         sum(CASE WHEN cognition IS NOT NULL AND wc > 0 THEN cognition * wc END)
           / CAST(sum(CASE WHEN cognition IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS cognition,
         sum(CASE WHEN clout IS NOT NULL AND wc > 0 THEN clout * wc END)
           / CAST(sum(CASE WHEN clout IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS clout,
         sum(CASE WHEN social IS NOT NULL AND wc > 0 THEN social * wc END)
           / CAST(sum(CASE WHEN social IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS social,
         sum(CASE WHEN lifestyle IS NOT NULL AND wc > 0 THEN lifestyle * wc END)
           / CAST(sum(CASE WHEN lifestyle IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS lifestyle,
         sum(CASE WHEN work IS NOT NULL AND wc > 0 THEN work * wc END)
           / CAST(sum(CASE WHEN work IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS work,
         sum(CASE WHEN space IS NOT NULL AND wc > 0 THEN space * wc END)
           / CAST(sum(CASE WHEN space IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS space,
         sum(CASE WHEN cogproc IS NOT NULL AND wc > 0 THEN cogproc * wc END)
           / CAST(sum(CASE WHEN cogproc IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS cogproc,
         sum(CASE WHEN authentic IS NOT NULL AND wc > 0 THEN authentic * wc END)
           / CAST(sum(CASE WHEN authentic IS NOT NULL AND wc > 0 THEN wc END) AS DOUBLE) AS authentic
  FROM t
  GROUP BY course_code, term, assignment_order, assignment_name, short_name, due_date, exam_mapping_note, filename
),
ids AS (
  SELECT course_code, term, original_student_id,
         'Student ' || dense_rank() OVER (PARTITION BY course_code, term ORDER BY original_student_id) AS anon_student_id
  FROM (SELECT DISTINCT course_code, term, original_student_id FROM a)
)
SELECT a.*, ids.anon_student_id,
       (coalesce(analytic, 0.0) + coalesce(cognition, 0.0)) / nullif(CAST(analytic IS NOT NULL AS INTEGER) + CAST(cognition IS NOT NULL AS INTEGER), 0) AS thinking,
       (coalesce(clout, 0.0) + coalesce(social, 0.0)) / nullif(CAST(clout IS NOT NULL AS INTEGER) + CAST(social IS NOT NULL AS INTEGER), 0) AS social_leadership,
       (coalesce(lifestyle, 0.0) + coalesce(work, 0.0)) / nullif(CAST(lifestyle IS NOT NULL AS INTEGER) + CAST(work IS NOT NULL AS INTEGER), 0) AS work_lifestyle,
       (coalesce(perception, 0.0) + coalesce(space, 0.0) + coalesce(tone, 0.0)) / nullif(CAST(perception IS NOT NULL AS INTEGER) + CAST(space IS NOT NULL AS INTEGER) + CAST(tone IS NOT NULL AS INTEGER), 0) AS experiential
FROM a JOIN ids ON a.course_code = ids.course_code AND a.term = ids.term
 AND a.original_student_id = ids.original_student_id
