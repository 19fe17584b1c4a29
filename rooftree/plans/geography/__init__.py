"""Region, district and suburb loads from the locality hierarchy, and the suburb adjacency graph."""
