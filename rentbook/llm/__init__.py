"""Preparation of training text: chat formatting, classifiers, deduplication,
repetition rules, vector search, sharding, mixing and token encoding."""
