"""Landing file readers and table storage."""
