"""Reporting tables built from operators: the flat patient table, documents, changelogs, SQL views."""
