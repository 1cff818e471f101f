"""Salary jobs built from the operators and sources."""
