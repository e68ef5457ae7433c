"""Operators that prepare text for language-model training, each on whole tables.

Nothing else in the library imports this subpackage.
"""
