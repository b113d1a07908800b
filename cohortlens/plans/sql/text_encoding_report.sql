-- Per text file directly in a course folder: what normalisation has to repair.
WITH f AS (
  SELECT path, content, decode(content, 'replace') AS t
  FROM exam_texts
  WHERE len(string_split(path, '/')) = 3 AND lower(regexp_extract(path, '[^/]*$')) LIKE '%.txt'
)
SELECT path,
       try(decode(content)) IS NULL AND octet_length(content) > 0 AS invalid_bytes,
       CAST(length(t) - length(regexp_replace(t, '[\x{FEFF}\x{200B}\x{200C}\x{200D}\x{2060}]', '', 'g')) AS INTEGER) AS n_invisible,
       CAST(length(t) - length(replace(t, chr(13), '')) AS INTEGER) AS n_cr,
       CAST(length(t) - length(replace(t, chr(160), '')) AS INTEGER) AS n_nbsp,
       octet_length(content) = 0 AS empty
FROM f
