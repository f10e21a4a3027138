"""Table readers, export-file parsing, versioned table storage and sinks."""
