"""Jobs that prepare text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text`` and any other columns) or a ``conversations`` table. Nothing else in
the library imports this package.
"""
