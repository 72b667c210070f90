"""Training-data operators: cleaning, deduplicating, labelling, mixing and packing text.

The operators take a ``documents`` DataFrame (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or a ``pages`` DataFrame (``page_id``, ``url``,
``html``). Nothing else in the library depends on this subpackage.
"""
