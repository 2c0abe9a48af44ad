"""Source schemas, readers, staging extracts, watermarks and the table store."""
