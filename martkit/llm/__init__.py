"""Preparation of text corpora for language-model training.

Classifiers, deduplication, tokenization, packing, sharding and exact vector
search over a ``documents`` table.  Nothing else in the library imports this
package.
"""
