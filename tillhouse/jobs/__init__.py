"""Idempotent batch jobs that populate the lake. Each can be stopped and rerun without duplicating or losing rows."""
