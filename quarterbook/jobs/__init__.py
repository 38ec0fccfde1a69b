"""Batch jobs that write their results and are safe to rerun after an interruption."""
