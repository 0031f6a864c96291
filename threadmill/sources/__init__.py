"""Input schemas, readers, and tables that persist across job runs."""
