"""Sales analysis beyond the dashboard: trends, product rankings, baskets, margins and sketches."""
