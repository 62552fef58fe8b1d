"""Preparation of language-model training text: filtering, de-duplication, tokenisation and
search, as distributed DataFrame operators."""
