SELECT id, count_commits FROM {{event_details}}
