"""Clickstream and ad-click analytics for an online shop, built on PySpark."""
