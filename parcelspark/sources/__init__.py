"""Table schemas, readers and writers, file formats and the reporting database sink."""
