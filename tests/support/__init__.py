"""Test data builders, brute-force reference implementations and assertion helpers."""
