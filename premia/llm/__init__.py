"""Operators that prepare text for training language models: quality rules and models,
license scans, sharding, deduplication by line, fingerprint and passage, tokenization,
packing and document sketches.

Every operator takes a DataFrame of documents (``doc_id``, ``text``) and works on whole
texts.  ``premia.llm.jobs`` applies them to a folder of tables.
"""
