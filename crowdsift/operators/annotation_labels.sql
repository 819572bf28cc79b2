-- Continues the WITH clause of the payload rules.
, strings AS (
  SELECT w.id AS wid, c.id AS content_id, c.strings::JSON AS sj
  FROM workflows w JOIN workflow_contents c ON c.workflow_id = w.id AND c.language = w.primary_language
),
rows AS (
  SELECT e.k, CAST(row_number() OVER (PARTITION BY e.k ORDER BY e.ai, e.ii) - 1 AS INTEGER) AS position, e.task,
    CASE WHEN e.kind = 'drawing' THEN CAST(CAST(e.x ->> '$.tool' AS DOUBLE) AS INTEGER) END AS tool,
    CASE WHEN e.kind IN ('single', 'multiple') THEN CAST(trunc(CAST(e.x ->> '$' AS DOUBLE)) AS INTEGER) END AS value
  FROM el e WHERE e.k IN (SELECT k FROM accepted)
)
SELECT a.id, r.position, s.content_id, r.task, r.tool, r.value,
  replace(regexp_replace(coalesce(json_extract_string(s.sj, '$."' || r.task || '.question"'), ''),
          '(^|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|', '\1', 'g'), chr(10), ' ') AS task_label,
  CASE WHEN r.tool IS NULL THEN '' ELSE
    replace(regexp_replace(coalesce(json_extract_string(s.sj, '$."' || r.task || '.tools.' || r.tool || '.label"'), ''),
            '(^|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|', '\1', 'g'), chr(10), ' ') END AS tool_label,
  CASE WHEN r.value IS NULL THEN '' ELSE
    replace(regexp_replace(coalesce(json_extract_string(s.sj, '$."' || r.task || '.answers.' || r.value || '.label"'), ''),
            '(^|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|', '\1', 'g'), chr(10), ' ') END AS value_label
FROM rows r JOIN accepted a ON a.k = r.k JOIN strings s ON s.wid = a.workflow_id
