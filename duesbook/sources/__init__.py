"""Table schemas, typed readers, request-log parsing and file/database I/O."""
