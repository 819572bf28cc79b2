-- Continues the WITH clause of the payload rules: the classifications table of the project
-- with the most records (smallest id on ties).
, busiest AS (
  SELECT project_id FROM classification_records GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1
),
tasks AS (SELECT k, list(task ORDER BY ai, ii) AS tasks FROM el GROUP BY k)
SELECT a.id, a.project_id, a.user_id, a.workflow_id, a.updated_at, a.created_at, a.user_group_id, a.completed,
  a.gold_standard, a.expert_classifier, a.workflow_version,
  a.subject_list AS subject_ids,
  a.user_ip, coalesce(t.tasks, CAST([] AS VARCHAR[])) AS answered_tasks
FROM accepted a LEFT JOIN tasks t ON t.k = a.k
WHERE a.project_id = (SELECT project_id FROM busiest)
