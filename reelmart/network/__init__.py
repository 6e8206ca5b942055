"""Collaboration graph analysis and entity resolution for names and titles."""
