"""Readers: project tables, the landed event log and the purchase generator."""
