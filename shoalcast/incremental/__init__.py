"""Incrementally maintained tables that always match a full refresh over all ingested batches."""
