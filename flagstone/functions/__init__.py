"""Column builders. Every function takes column names or Columns and returns a Column."""
