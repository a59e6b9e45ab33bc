"""Token counting, encoding and decoding with a SentencePiece vocabulary."""
