"""Column expressions for the parsing, validation and conversion rules shared by all jobs."""
