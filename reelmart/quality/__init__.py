"""Data tests, freshness checks, quarantine, and audits that detect issues before they fail a run."""
