-- Question composites with each student's exam score for the question.
WITH ids AS (SELECT DISTINCT course_code, term, original_student_id, anon_student_id FROM {{_named}}),
marks AS (
  SELECT course_code, term, trim(student_id) AS original_student_id, upper(q) AS question, score
  FROM (UNPIVOT exam_scores ON q1, q2, q3, q4, q5, q6, q7 INTO NAME q VALUE score) 
),
allrows AS (
  SELECT course_code, term, trim(student_id) AS original_student_id, upper(q) AS question
  FROM (UNPIVOT (SELECT course_code, term, student_id, coalesce(q1, 0) AS q1, coalesce(q2, 0) AS q2, coalesce(q3, 0) AS q3, coalesce(q4, 0) AS q4, coalesce(q5, 0) AS q5, coalesce(q6, 0) AS q6, coalesce(q7, 0) AS q7 FROM exam_scores)
        ON q1, q2, q3, q4, q5, q6, q7 INTO NAME q VALUE score)
),
counts AS (
  SELECT course_code, term, original_student_id, question, count(*) AS n_rows FROM allrows GROUP BY ALL
),
agreed AS (
  SELECT c.course_code, c.term, c.original_student_id, c.question,
         CASE WHEN count(m.score) = c.n_rows AND min(m.score) = max(m.score) THEN min(m.score) END AS midterm_score
  FROM counts c LEFT JOIN marks m
    ON m.course_code = c.course_code AND m.term = c.term AND m.original_student_id = c.original_student_id
   AND m.question = c.question
  GROUP BY c.course_code, c.term, c.original_student_id, c.question, c.n_rows
),
scored AS (
  SELECT a.course_code, a.term, i.anon_student_id, a.question, a.midterm_score
  FROM agreed a JOIN ids i ON a.course_code = i.course_code AND a.term = i.term
   AND a.original_student_id = i.original_student_id
)
SELECT c.*, s.midterm_score
FROM {{question_composites}} c
LEFT JOIN scored s ON c.course_code = s.course_code AND c.term = s.term
 AND c.anon_student_id = s.anon_student_id AND c.question = s.question
