"""Continuous incident cleaning."""
