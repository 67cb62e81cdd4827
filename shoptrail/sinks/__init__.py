"""Writers for result tables, catalog tables, databases, topics and key-value stores."""
