"""Test suite for tillworks."""
