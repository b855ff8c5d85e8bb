"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or archives):
``language``, ``mixing``, ``quality``, ``packing``, ``toxicity``, ``jaccard``,
``sharding``, ``warc``, ``tokens`` and ``fingerprints``.  ``texts`` holds the
word hashing and Arrow plumbing that they share.
"""
