"""Column expressions and argument validators shared by all jobs."""
