"""Preparation of language-model training data: tokens, quality, duplicates, packing, chat."""
