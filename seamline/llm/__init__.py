"""Text corpus preprocessing for language model training.

Cleaning: ``quality``, ``urls``, ``licenses``. Deduplication: ``exact_dedup``, ``jaccard_join``. Tokenization:
``token_counts``, ``bpe``. Layout: ``chat``, ``packing``, ``sharding``. ``queries`` runs each over a folder of tables.

Unless an operator documents otherwise, null text is treated as empty, duplicate rows are counted separately,
empty input produces empty output, and output columns overwrite input columns of the same name.
"""
