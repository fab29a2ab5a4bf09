"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: quality
classification, line-level filtering, language identification, exact and near
deduplication, license, credential and personal-data scans, tokenisation and
packing. Operators read whole texts and return one row per document (or per
piece of one), keyed by the document's id.
"""
