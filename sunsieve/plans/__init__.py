"""Jobs that modify a warehouse, as steps that each commit atomically and exactly once."""
