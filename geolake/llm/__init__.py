"""Preparing text corpora for language-model training: dedup, cleaning, scoring, mixing."""
