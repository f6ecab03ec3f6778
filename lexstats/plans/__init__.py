"""Queries over a folder of input tables, path-to-path jobs and the running statistics table."""
