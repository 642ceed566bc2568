"""Preparing documents and web pages as training data for language models."""
