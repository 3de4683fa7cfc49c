"""Text corpus preparation for language-model training: cleaning, deduplication, decontamination and packing.

Nothing else in the library depends on this subpackage. README.md in this folder describes its operators.
"""
