"""Tests for ``tidemark.functions``."""
