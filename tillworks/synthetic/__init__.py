"""Deterministic synthetic data generation at any scale, fault injection, and data cleaning evaluation."""
