"""Preparation of text corpora for training language models: finding copies,
repeated passages, benchmark text and secrets, identifying languages,
sampling for quality, mixing sources, and formatting chats and web captures.

Nothing else in the library imports this package.
"""
