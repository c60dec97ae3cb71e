"""Prepare text corpora for language model training: archiving, cleaning, mixing and encoding.

The rest of the library doesn't depend on this package.
"""
