SELECT id, string_split(repo.name, '/')[2] AS repo_name FROM lake_events
