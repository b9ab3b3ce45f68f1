"""Preparing text corpora for language-model training: formatting, language
identification, quality, near-duplicates, decontamination, token files."""
