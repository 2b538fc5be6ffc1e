"""Composed jobs: cleaning, enrichment, merging and reporting."""
