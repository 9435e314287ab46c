"""Reusable DataFrame operators; each works on any DataFrame with the named columns."""
