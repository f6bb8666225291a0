"""Text preprocessing for language model training.

Filters: ``toxicity``, ``exact_dedup``, ``jaccard_join``, ``substring_dedup``, ``decontamination``
and ``pseudonyms``. Tokens: ``token_counts``, ``packing`` and ``token_files``. Crawls: ``warc`` and
``warc_store``. Whole datasets: ``mixing`` and ``merkle``. Embeddings: ``whitening``. ``reports``
applies each of them to the tables in a data directory.

Operators take a DataFrame with a BIGINT ``doc_id`` column and a ``text`` column. The rest of
``tallyhouse`` does not import this package.
"""
