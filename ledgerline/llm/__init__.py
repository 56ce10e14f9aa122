"""Training-data operators: cleaning, deduplicating, scoring, mixing and encoding text corpora."""
