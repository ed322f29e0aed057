"""Prepare text corpora for language-model training: filtering, deduplication, mixing, packing and sharding.

Each operator has its own module, with its jobs defined at the end. Jobs read these Parquet tables from a data directory:

* ``documents``: ``doc_id``, ``text``, ``source``, ``n_chars`` and any other columns
* ``labels``: ``doc_id``, ``quality`` and ``toxic`` (0 or 1), for a subset of the documents
* ``embeddings`` and ``queries``: ``vec_id``, ``embedding``
* ``pages``: ``page_id``, ``url``; and optionally ``page_labels``: ``page_id``, ``bad``
* ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``

The rest of the library does not depend on this package.
"""
