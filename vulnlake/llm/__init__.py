"""Preparation of text, page and vector corpora for model training."""
