"""Shared test data builders, assertion helpers and brute-force reference implementations."""
