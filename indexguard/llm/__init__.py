"""Preparation of text corpora for language-model training: copies, licences, languages,
secrets, toxicity, web addresses, source mixing and sequence packing."""
