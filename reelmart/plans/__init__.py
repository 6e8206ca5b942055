"""Pipelines that load source deliveries through the raw, staging and fact layers of the warehouse."""
