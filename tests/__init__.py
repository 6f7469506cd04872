"""Tests for the vaultmart library."""
