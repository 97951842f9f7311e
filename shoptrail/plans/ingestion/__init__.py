"""Event ingestion jobs: publishing, landing, decoding, validating and flattening."""
