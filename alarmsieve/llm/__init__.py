"""Prepare text corpora for language-model training: filter, deduplicate, mix, encode and search.

Document operators take a DataFrame with an integer id column and a text column, and return it with
result columns added. A result column replaces an input column of the same name; all other columns
pass through, regardless of name. Words are delimited by ASCII whitespace, and lines by line feeds.

Nothing else in the package imports this subpackage.
"""
