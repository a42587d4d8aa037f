"""Reading and writing: declared schemas, file formats, catalog tables and the shared workspace."""
