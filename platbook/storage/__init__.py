"""Result storage: scratch tables, restartable table stores, per-ZIP partitions and CSV exports."""
