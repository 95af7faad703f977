"""Idempotent writers that keep output correct when a job is rerun or restarted after an interruption."""
