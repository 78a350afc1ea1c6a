SELECT id, payload['head'] AS head FROM lake_events
