"""Readers for the landed tables, the archive, captured polls and the live
topic."""
