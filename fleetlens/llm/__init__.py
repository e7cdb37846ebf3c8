"""Text-corpus operators for preparing language-model training data.

Each module holds one operator over a DataFrame of documents; ``queries``
applies them to a ``documents`` table, and ``corpus_pipeline.py`` at the top
of the repository chains five of them.
"""
