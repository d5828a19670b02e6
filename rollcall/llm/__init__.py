"""Preparing text corpora for training language models: duplicates, quality, secrets, token
counts, mixing, packing, sharding and nearest neighbours of embeddings."""
