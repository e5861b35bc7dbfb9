"""Operators that prepare text corpora for language-model training.

Each module holds one operator over documents (or vectors); ``queries``
applies them to the tables of a data folder.
"""
