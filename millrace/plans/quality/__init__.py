"""Data quality audits that catch bad data in the replica before it reaches a report."""
