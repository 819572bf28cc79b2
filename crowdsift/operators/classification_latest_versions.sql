-- Continues the WITH clause of the payload rules: the winning candidate per id.
, tasks AS (SELECT k, list(task ORDER BY ai, ii) AS tasks FROM el GROUP BY k),
ranked AS (
  SELECT a.*, coalesce(t.tasks, CAST([] AS VARCHAR[])) AS answered,
    row_number() OVER (PARTITION BY a.id ORDER BY a.updated_at DESC, a.source_rank DESC,
                       a.msg_time DESC NULLS LAST, a.kafka_partition DESC NULLS LAST,
                       a.kafka_offset DESC NULLS LAST) AS rn
  FROM accepted a LEFT JOIN tasks t ON t.k = a.k
)
SELECT id, project_id, user_id, workflow_id, updated_at, created_at, user_group_id, completed, gold_standard,
       expert_classifier, workflow_version, subject_list AS subject_ids, user_ip, answered AS answered_tasks, source
FROM ranked WHERE rn = 1
