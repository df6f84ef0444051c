"""Preparation of text for training language models: cleaning, copies, mixing, tokens, shards."""
