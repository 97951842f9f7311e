"""Jobs that monitor traffic, message delivery and data quality."""
