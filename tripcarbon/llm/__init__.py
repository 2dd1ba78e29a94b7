"""Preparing text corpora for training: sharding, near-copy removal, quality rules, mixing and token files."""
