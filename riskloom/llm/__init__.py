"""Text corpus preparation for language model training: labelling, filtering, deduplication and packing.

Nothing else in riskloom depends on this package. See ``documents`` for the input format shared by its operators.
"""
