"""Tests for the text operators. All texts, chats, pages and personal data in these tests are synthetic."""
