"""Batch jobs that write data: producer, store maintenance, quarantine and dashboard."""
