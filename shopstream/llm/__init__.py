"""Preparation of training text at scale: quality scoring, language-model
scoring, near-duplicate and repeated-passage removal, HTML extraction,
tokenization, packing and vector search."""
