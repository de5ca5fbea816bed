"""Text corpus preparation for language model training.

The operators filter, deduplicate, annotate, mix and shard DataFrames of documents (``doc_id``,
``text`` and, where documented, ``source`` or ``lang``). ``queries`` applies each operator to
a directory of tables. Nothing else in the library depends on this package.
"""
