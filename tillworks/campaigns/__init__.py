"""Discount campaigns: historical performance, projections and approval."""
