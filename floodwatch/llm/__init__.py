"""Operators for preparing web text as language-model training data."""
