"""Reading source tables, landed files, API responses, change logs and schemas."""
