"""Preparation of text corpora for language-model training, as Spark jobs.

Quality scoring, language identification, secret and licence scans, near
duplicate detection for texts and embeddings, benchmark decontamination, token
counts, token files and packing. Nothing else in the library imports this
subpackage.
"""
