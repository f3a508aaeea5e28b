"""Readers for the pipeline's input tables, file listings, probes and clips."""
