"""Operators that prepare text for training language models: scoring,
cleaning, de-duplication, decontamination and mixing."""
