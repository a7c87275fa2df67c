"""Reusable DataFrame operators: incremental loading, change-data capture, Type 2 history,
joins, data-quality checks, table history and approximate statistics."""
