"""Test data, assertion helpers and pure-Python reference implementations."""
