"""Inventory analytics: stock on hand, valuation, stockout risk and stock history."""
