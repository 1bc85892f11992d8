"""Tests for ``tidemark.sources``."""
