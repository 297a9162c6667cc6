"""Idempotent batch jobs that load and maintain the warehouse."""
