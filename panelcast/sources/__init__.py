"""Reading and writing tables: declared schemas, CSV, format conversion, versioned tables, settings."""
