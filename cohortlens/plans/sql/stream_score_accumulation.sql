-- Per-submission accumulated scores: what the stream holds once every row has arrived.
SELECT course_code, term, assignment_order, filename, segment_count, wc, analytic, tone, perception, insight, cause, allure, curiosity, prosocial, cognition, clout, social, lifestyle, work, space, cogproc, authentic FROM {{_named}}
