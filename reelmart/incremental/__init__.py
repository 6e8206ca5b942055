"""Incremental fact table updates and change detection between exports."""
