"""Preparation of text corpora for language-model training: scans, filters, joins, scoring and packing."""
