"""lexstats: per-word paragraph statistics of text corpora on Apache Spark.

For every word, over the paragraphs (physical lines) that contain it: the
paragraph count, total count and sum of squared counts — exact 64-bit sums
that merge across runs — and the mean and population variance derived from
them. See ``plans`` for ready queries and jobs, ``operators`` for the
DataFrame building blocks and ``functions`` for the column expressions.
"""

__version__ = "0.1.0"
