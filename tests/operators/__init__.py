"""Tests for ``tidemark.operators``."""
