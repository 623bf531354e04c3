"""Preparation of text corpora for language-model training.

Operators over tables of documents and conversations: secret scanning, chat
formatting, balanced shards, near-duplicate groups, byte-pair encoding, removal
of repeated passages, benchmark decontamination, and quality and toxicity
scores. Every operator takes DataFrames and column names and returns a
DataFrame; nothing is gathered in one task or on the driver except tables whose
size is bounded by a parameter.
"""
