"""Core derivations and checks as DataFrame-to-DataFrame operators."""
