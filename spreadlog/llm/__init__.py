"""Preparing text corpora for language-model training.

Each module holds one operator on documents, pages or conversations;
``queries`` runs them over a folder of Parquet tables.  Nothing outside this
package imports it.
"""
