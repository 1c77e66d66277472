"""Operators that prepare text collections for training language models:
quality and toxicity scores, near-duplicate classes, benchmark
decontamination, secret removal, main-text extraction, chat formatting,
sharding, subword encoding and nearest-neighbour search."""
