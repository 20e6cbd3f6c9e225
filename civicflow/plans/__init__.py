"""Composed daily runs over the operators: incremental run, catch-up, backfill and reports."""
