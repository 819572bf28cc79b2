, busiest AS (
  SELECT project_id FROM classification_records GROUP BY project_id ORDER BY count(*) DESC, project_id LIMIT 1
)
SELECT * FROM export WHERE project_id = (SELECT project_id FROM busiest)
