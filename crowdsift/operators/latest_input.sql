-- The payload rules read database records and classification messages together, as candidates
-- for the current version of each classification (keys kept apart: even for records, odd for
-- messages).
, rec AS (
  SELECT 'database' AS source, 0 AS source_rank, CAST(NULL AS TIMESTAMP) AS msg_time,
         CAST(NULL AS INTEGER) AS kafka_partition, CAST(NULL AS BIGINT) AS kafka_offset, 2 * k AS k,
         id, project_id, user_id, workflow_id, updated_at, created_at, user_group_id, completed, gold_standard, expert_classifier, workflow_version, subject_list, user_ip, mj, aj, fields_ok
  FROM rec_db
  UNION ALL
  SELECT 'stream', 1, msg_time, kafka_partition, kafka_offset, 2 * k + 1,
         id, project_id, user_id, workflow_id, updated_at, created_at, user_group_id, completed, gold_standard, expert_classifier, workflow_version, subject_list, user_ip, mj, aj, fields_ok
  FROM rec_stream
)
