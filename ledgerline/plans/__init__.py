"""Batch jobs that chain operators, sources and sinks into a refresh."""
