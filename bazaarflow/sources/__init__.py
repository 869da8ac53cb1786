"""Readers and writers for tables, files, topics and relational stores."""
