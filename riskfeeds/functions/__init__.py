"""Column expressions shared by the operators: text, numbers, dates and classification rules.

All are built from native Spark functions, so they run inside whole-stage code
generation and need no Python worker.
"""
