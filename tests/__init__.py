"""Tests for kerbflow."""
