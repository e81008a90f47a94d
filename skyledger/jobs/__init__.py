"""Batch ETL jobs. Each can be safely interrupted and restarted."""
