"""Prepare text corpora for language model training: scanning, deduplication, mixing and tokenisation.

Operators read only the columns listed in their docstrings, so extra input columns cannot cause
name collisions. Nothing outside this package depends on it.
"""
