"""Operators that clean, judge, compare and pack text for language-model training."""
