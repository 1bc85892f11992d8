"""Tests for ``tidemark.models``."""
