"""Preparation of language-model training data: filtering, de-duplication, mixing, packing, archives."""
