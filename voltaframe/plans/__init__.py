"""Composed jobs: cleaning, ingest, exports and table maintenance."""
