"""Tokenize and detokenize text with a given vocabulary."""
