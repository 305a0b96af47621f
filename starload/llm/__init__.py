"""Operators that prepare web and text corpora for language-model training."""
