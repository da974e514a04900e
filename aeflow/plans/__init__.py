"""Composed analyses and jobs."""
