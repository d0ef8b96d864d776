"""Preparing text collections for language-model training.

Each module holds one operator over a DataFrame of documents, pages or
vectors.  Words are runs of characters other than ASCII white space, texts
are read whole, and a null text counts as an empty one unless a docstring
says otherwise.  Operators read only the columns they name, so further
columns of any name do no harm.

- ``url_filter``       exact host blocking with a Bloom filter cascade
- ``secret_scan``      credentials by pattern and by entropy, and their removal
- ``vector_search``    nearest vectors with a pruned graph for each shard
- ``repeated_text``    passages that occur earlier in the collection
- ``page_text``        article text of HTML pages
- ``packing``          token sequences of a fixed length
- ``mixing``           document rates that meet target shares of domains
- ``quality_model``    a learned quality score
- ``near_copies``      groups of near copies by SimHash
- ``quality_rules``    hand-written quality rules with a ledger of failures
- ``text_likelihood``  probability of texts under a mixed-context language model
- ``periodic_text``    stretches that repeat with a fixed period
- ``manifest``         a Merkle tree over a collection, with a proof for each document
"""
