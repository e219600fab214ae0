"""Readers and writers: tables, JSON, CSV, workbooks, layers and tables kept in batches."""
