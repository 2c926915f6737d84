"""End-to-end batch jobs that take paths, chain the operators and write their results."""
