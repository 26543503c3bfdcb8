"""Batch job entry points. Each job reads its inputs, runs plans and writes the results."""
