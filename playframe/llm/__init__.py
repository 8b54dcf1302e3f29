"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

The rest of the library does not depend on this package.
"""
