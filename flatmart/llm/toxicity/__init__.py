"""Weakly supervised toxicity scoring: labelling functions (voters), label model and classifier."""
