-- One row per (cohort, assignment, scored file): segments, summed words and word-count-weighted means.
WITH m AS {{match_files}}
SELECT m.course_code, m.term, m.assignment_order, m.assignment_name, s.filename,
       coalesce(nullif(regexp_extract(s.filename, '^[^_.]+'), ''), s.filename) AS original_student_id,
       count(*) AS segment_count, coalesce(sum(s.wc), 0) AS wc,
       sum(CASE WHEN analytic IS NOT NULL AND NOT isnan(analytic) AND wc > 0 THEN analytic * wc END)
         / CAST(sum(CASE WHEN analytic IS NOT NULL AND NOT isnan(analytic) AND wc > 0 THEN wc END) AS DOUBLE) AS analytic,
       sum(CASE WHEN tone IS NOT NULL AND NOT isnan(tone) AND wc > 0 THEN tone * wc END)
         / CAST(sum(CASE WHEN tone IS NOT NULL AND NOT isnan(tone) AND wc > 0 THEN wc END) AS DOUBLE) AS tone,
       sum(CASE WHEN perception IS NOT NULL AND NOT isnan(perception) AND wc > 0 THEN perception * wc END)
         / CAST(sum(CASE WHEN perception IS NOT NULL AND NOT isnan(perception) AND wc > 0 THEN wc END) AS DOUBLE) AS perception,
       sum(CASE WHEN insight IS NOT NULL AND NOT isnan(insight) AND wc > 0 THEN insight * wc END)
         / CAST(sum(CASE WHEN insight IS NOT NULL AND NOT isnan(insight) AND wc > 0 THEN wc END) AS DOUBLE) AS insight,
       sum(CASE WHEN cause IS NOT NULL AND NOT isnan(cause) AND wc > 0 THEN cause * wc END)
         / CAST(sum(CASE WHEN cause IS NOT NULL AND NOT isnan(cause) AND wc > 0 THEN wc END) AS DOUBLE) AS cause,
       sum(CASE WHEN allure IS NOT NULL AND NOT isnan(allure) AND wc > 0 THEN allure * wc END)
         / CAST(sum(CASE WHEN allure IS NOT NULL AND NOT isnan(allure) AND wc > 0 THEN wc END) AS DOUBLE) AS allure,
       sum(CASE WHEN curiosity IS NOT NULL AND NOT isnan(curiosity) AND wc > 0 THEN curiosity * wc END)
         / CAST(sum(CASE WHEN curiosity IS NOT NULL AND NOT isnan(curiosity) AND wc > 0 THEN wc END) AS DOUBLE) AS curiosity,
       sum(CASE WHEN prosocial IS NOT NULL AND NOT isnan(prosocial) AND wc > 0 THEN prosocial * wc END)
         / CAST(sum(CASE WHEN prosocial IS NOT NULL AND NOT isnan(prosocial) AND wc > 0 THEN wc END) AS DOUBLE) AS prosocial,
       sum(CASE WHEN cognition IS NOT NULL AND NOT isnan(cognition) AND wc > 0 THEN cognition * wc END)
         / CAST(sum(CASE WHEN cognition IS NOT NULL AND NOT isnan(cognition) AND wc > 0 THEN wc END) AS DOUBLE) AS cognition,
       sum(CASE WHEN clout IS NOT NULL AND NOT isnan(clout) AND wc > 0 THEN clout * wc END)
         / CAST(sum(CASE WHEN clout IS NOT NULL AND NOT isnan(clout) AND wc > 0 THEN wc END) AS DOUBLE) AS clout,
       sum(CASE WHEN social IS NOT NULL AND NOT isnan(social) AND wc > 0 THEN social * wc END)
         / CAST(sum(CASE WHEN social IS NOT NULL AND NOT isnan(social) AND wc > 0 THEN wc END) AS DOUBLE) AS social,
       sum(CASE WHEN lifestyle IS NOT NULL AND NOT isnan(lifestyle) AND wc > 0 THEN lifestyle * wc END)
         / CAST(sum(CASE WHEN lifestyle IS NOT NULL AND NOT isnan(lifestyle) AND wc > 0 THEN wc END) AS DOUBLE) AS lifestyle,
       sum(CASE WHEN work IS NOT NULL AND NOT isnan(work) AND wc > 0 THEN work * wc END)
         / CAST(sum(CASE WHEN work IS NOT NULL AND NOT isnan(work) AND wc > 0 THEN wc END) AS DOUBLE) AS work,
       sum(CASE WHEN space IS NOT NULL AND NOT isnan(space) AND wc > 0 THEN space * wc END)
         / CAST(sum(CASE WHEN space IS NOT NULL AND NOT isnan(space) AND wc > 0 THEN wc END) AS DOUBLE) AS space,
       sum(CASE WHEN cogproc IS NOT NULL AND NOT isnan(cogproc) AND wc > 0 THEN cogproc * wc END)
         / CAST(sum(CASE WHEN cogproc IS NOT NULL AND NOT isnan(cogproc) AND wc > 0 THEN wc END) AS DOUBLE) AS cogproc,
       sum(CASE WHEN authentic IS NOT NULL AND NOT isnan(authentic) AND wc > 0 THEN authentic * wc END)
         / CAST(sum(CASE WHEN authentic IS NOT NULL AND NOT isnan(authentic) AND wc > 0 THEN wc END) AS DOUBLE) AS authentic
FROM score_segments s JOIN m ON s.source_path = m.path
GROUP BY m.course_code, m.term, m.assignment_order, m.assignment_name, s.filename
