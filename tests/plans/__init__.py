"""Tests for ``tidemark.plans``."""
