"""Column expressions: text rules, statistics lines and records, vectors."""
