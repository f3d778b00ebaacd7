"""Column expressions for text, identifiers and record fields, and the XML parser that runs on executors."""
