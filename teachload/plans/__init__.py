"""End-to-end reports, each with a SQL text that states its result."""
