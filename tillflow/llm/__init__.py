"""Preparing text for language-model training.

Each module holds one operator over plain DataFrames: main-text extraction,
near-duplicate joins, repeated passages, packing, token counts, quality and
toxicity scores, vector search, benchmark decontamination and secret scans.
``queries`` applies them to the ``documents``, ``pages``, ``benchmark``,
``labels`` and ``embeddings`` tables.
"""
