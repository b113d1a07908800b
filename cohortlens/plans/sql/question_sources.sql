-- Available exam questions, one row per distinct mapped source.
SELECT course_code, term, question, min(question_topic) AS question_topic, source
FROM (SELECT course_code, term, question, question_topic, trim(unnest(string_split(primary_sources, '|'))) AS source
      FROM question_map WHERE available_now)
WHERE source <> ''
GROUP BY course_code, term, question, source
