-- PDF and DOCX uploads that sit directly in a course folder, any extension case.
SELECT path, name AS file_name, regexp_replace(name, '(.)\.[^.]*$', '\1') AS stem,
       lower(regexp_extract(name, '[^.]*$')) AS format, modification_time, length
FROM (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM exam_uploads)
WHERE len(string_split(path, '/')) = 3 AND contains(name, '.')
  AND lower(regexp_extract(name, '[^.]*$')) IN ('pdf', 'docx')
