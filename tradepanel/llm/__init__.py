"""Corpus preparation for language-model training: deduplicate, filter, redact, pack and store documents.

Every operator takes a DataFrame with ``doc_id`` and ``text`` and returns a
DataFrame.  Further columns are carried along where documents are returned.
"""
