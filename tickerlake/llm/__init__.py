"""Preparation of text corpora for language-model training: deduplication, language, quality,
personal data, licences, URL rules, benchmark overlap and source mixing."""
