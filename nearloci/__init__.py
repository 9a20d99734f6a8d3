"""Find co-located genes across large genome collections with Spark."""
