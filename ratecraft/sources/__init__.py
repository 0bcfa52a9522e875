"""Readers and validators for the raw tables: rating facts, catalogue lines, feed lines."""
