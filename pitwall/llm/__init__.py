"""Preparing text corpora for language-model training, at the scale of the whole corpus."""
