SELECT id, actor.login AS user_name FROM lake_events
