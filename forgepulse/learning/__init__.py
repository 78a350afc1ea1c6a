"""Models trained on activity: churn, bot detection, segmentation, recommendations and forecasts."""
