"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and, beside it, the
job that applies the operator to a deployment's ``documents`` table.  Nothing
else in the library imports this subpackage.
"""
