"""Tests for the millrace package."""
