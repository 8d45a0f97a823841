"""Operators that prepare text corpora for language-model training.

Each module holds one operator; :mod:`applens.llm.queries` applies them to the
``documents`` and ``embeddings`` tables of a corpus folder.
"""
