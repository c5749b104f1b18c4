"""Column expressions, schemas, errors and ranking helpers shared by all stages."""
