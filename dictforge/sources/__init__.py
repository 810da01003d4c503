"""Table schemas and readers, the entity store, workbooks and JDBC."""
