"""Cleaning the raw feed with an audit trail, checking its quality, and publishing it for the dashboard."""
