"""Corpus preprocessing for language model training: filtering, deduplication, anonymisation and tokenisation."""
