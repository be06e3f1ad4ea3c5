"""Incrementally loaded tables, and restatements of reported metrics caused by late-arriving rows."""
