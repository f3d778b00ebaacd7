"""Tests for the operators that prepare training data."""
