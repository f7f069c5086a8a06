"""Tests for starweave."""
