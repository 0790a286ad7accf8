"""Daily jobs, backfills and end-to-end paths built from the operators."""
