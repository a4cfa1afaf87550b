"""Readers: the raw tables, broker topics, rule tables and databases."""
