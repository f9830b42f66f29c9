"""Incremental maintenance of stored tables from update batches and yearly assessment rolls."""
