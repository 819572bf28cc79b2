-- Every label of every workflow's primary-language strings, raw and cleaned: pipe margins at
-- the start and after each line feed or form feed removed, then line feeds turned into spaces.
SELECT w.id AS wid, c.id AS content_id, e.key AS label_key, e.value ->> '$' AS label,
       replace(regexp_replace(e.value ->> '$', '(^|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|', '\1', 'g'),
               chr(10), ' ') AS clean_label
FROM workflows w
JOIN workflow_contents c ON c.workflow_id = w.id AND c.language = w.primary_language,
     json_each(c.strings) AS e
