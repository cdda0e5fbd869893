"""Batch jobs that load and maintain a store."""
