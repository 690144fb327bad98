"""Reading and writing tables: text and typed reads, the stage store, SQL views."""
