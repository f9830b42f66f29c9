"""The three restartable stages that convert archives to CSV files: ingest, slice and export."""
