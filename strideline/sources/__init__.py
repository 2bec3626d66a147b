"""Readers and writers: base tables, corpus files, uploads, model table and layers."""
