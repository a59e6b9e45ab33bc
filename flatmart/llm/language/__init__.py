"""Language identification with one character language model per language."""
