-- The fifteen raw columns of every classification record, unchanged.
SELECT id, project_id, user_id, workflow_id, updated_at, created_at, user_group_id, completed,
       gold_standard, expert_classifier, workflow_version, subject_ids, metadata, annotations, user_ip
FROM classification_records
