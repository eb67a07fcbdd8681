"""Operators for building training corpora: filtering, near duplicates, mixing,
archives, language, toxicity, licences, links, tokens and vector search."""
