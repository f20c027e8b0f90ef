"""Whole-load plans and the named jobs built from the operators."""
