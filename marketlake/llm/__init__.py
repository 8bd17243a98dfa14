"""Operators that turn a raw web corpus into language-model training data."""
