"""Tests for ``tidemark.jobs``."""
