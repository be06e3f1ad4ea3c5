"""Ingestion of branch CSV sales exports: many files with differing and drifting schemas."""
