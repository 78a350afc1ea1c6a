SELECT id, org IS NOT NULL AS org_exists FROM lake_events
