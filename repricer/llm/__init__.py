"""Preparing text for language-model training: filtering, de-duplication, tokens, packing.

Nothing else in the package imports this subpackage. Each module holds one
operator on DataFrames; ``queries`` applies them to whole tables.
"""
