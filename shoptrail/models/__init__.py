"""Models trained on the logs: predictions, segments, recommendations and fraud scores."""
