"""Inputs and outputs: line and keyed files, statistics text and Parquet, replaceable committed outputs."""
