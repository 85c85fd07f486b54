"""Tests for the cairnway library."""
