"""Declared schemas, readers, validated ingestion and a versioned table store."""
