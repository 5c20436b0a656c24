"""Named queries and pipeline runs over a folder of source tables."""
