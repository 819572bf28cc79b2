SELECT a.id, a.project_id, a.workflow_id, CAST(e.ai AS INTEGER) AS annotation_index,
       CAST(e.ii AS INTEGER) AS item_index, e.task, CAST(trunc(CAST(e.x ->> '$' AS DOUBLE)) AS INTEGER) AS value
FROM el e JOIN accepted a ON a.k = e.k
WHERE e.kind = 'multiple'
