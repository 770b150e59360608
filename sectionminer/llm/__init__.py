"""Prepare a text corpus for training a language model.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``:

- filtering: ``languages``, ``urls``, ``decontamination`` and ``secret_scan``;
- duplicate detection: ``near_duplicates``, ``repeated_spans`` and ``fingerprints``;
- scoring: ``language_model``;
- tokenization and sharding: ``bpe`` and ``sharding``.

``queries`` runs them on a directory of Parquet tables. The rest of the library does not depend on this package.
"""
