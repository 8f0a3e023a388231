"""Raw table schemas, readers, writers and SQL views."""
