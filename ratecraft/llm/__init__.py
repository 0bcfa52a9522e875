"""Preparation of text corpora for training language models: scoring, de-duplication, mixing, tokens and search."""
