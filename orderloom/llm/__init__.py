"""Preparation of text and vector data for language-model training."""
