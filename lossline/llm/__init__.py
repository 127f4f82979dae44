"""Operators that turn a raw text corpus into language-model training data. See README.md in this folder."""
