"""Training-data operators: language, quality and toxicity scores, deduplication, tokens and packing."""
