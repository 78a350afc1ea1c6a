SELECT id, repo.id AS repo_id FROM lake_events
