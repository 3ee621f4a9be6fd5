"""Preparing text corpora for language-model training.

Filters (quality rules, toxicity), near-duplicate and repeated-passage removal,
language-model scores, tokenisation, token counts and sequence packing. Every
operator takes DataFrames and keeps the heavy work in Spark tasks; the jobs in
:mod:`starling.llm.jobs` apply them to the ``documents`` and ``embeddings`` tables.
"""
