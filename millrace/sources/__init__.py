"""Readers for the ERP replica and writers for job output."""
