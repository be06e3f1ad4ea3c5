"""Data layer for the sales and inventory dashboard: loading, filters, KPIs and charts."""
