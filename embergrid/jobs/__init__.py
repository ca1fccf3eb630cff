"""Restartable batch jobs that read from and write to caller-supplied paths."""
