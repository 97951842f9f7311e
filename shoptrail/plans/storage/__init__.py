"""Jobs that load, repair and replay the date-partitioned event table and evolve its schema."""
