"""Domestic sales jobs: orders, lines, fulfilment, repacking, fill rate and the full report."""
