"""Column expressions: times, archive paths, JSON fields and event predicates."""
