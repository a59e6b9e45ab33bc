"""Exact and near-duplicate removal for documents and passages."""
