"""Operators that prepare text corpora for training: deduplication, similarity joins, repeated
passages, benchmark decontamination, toxicity and language scoring, page extraction, URL rules
and source mixing. `jobs` applies each of them to a folder of tables."""
