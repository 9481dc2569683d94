"""Batch jobs that turn raw feeds into silver and gold tables, a model and its predictions."""
