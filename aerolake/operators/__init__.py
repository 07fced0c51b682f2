"""DataFrame operators: refinement, spatial join, dimensions, quality, alerts and analytics."""
