"""Preparation of text corpora for language-model training.

Tokenising, deduplication, quality, toxicity and language scoring, personal
data, chat formatting, vector search and benchmark decontamination, each as an
operator on DataFrames of documents. Nothing else in the library imports this
subpackage.
"""
