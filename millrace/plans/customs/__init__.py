"""Customs declaration jobs: market-wide analysis and individual exporter studies."""
