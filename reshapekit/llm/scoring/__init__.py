"""Document scoring models trained on a corpus."""
