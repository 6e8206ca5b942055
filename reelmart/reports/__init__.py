"""Reports and published tables for downstream consumers of the catalogue."""
