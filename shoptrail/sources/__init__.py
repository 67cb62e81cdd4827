"""Declared schemas, and readers for the tables and streams."""
