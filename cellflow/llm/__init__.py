"""Preparing text corpora for language-model training: format, pack, archive, filter, search and de-duplicate."""
