"""Tests for citeflow."""
