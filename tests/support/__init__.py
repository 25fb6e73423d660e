"""Shared test datasets and comparison helpers."""
