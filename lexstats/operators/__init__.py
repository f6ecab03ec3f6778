"""DataFrame operators: paragraphs and word counts, moments and merges, counters, validation, vectors, sketches."""
