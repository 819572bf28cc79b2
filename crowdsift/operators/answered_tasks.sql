SELECT a.id, coalesce(t.tasks, CAST([] AS VARCHAR[])) AS answered_tasks
FROM accepted a
LEFT JOIN (SELECT k, list(task ORDER BY ai, ii) AS tasks FROM el GROUP BY k) t ON t.k = a.k
