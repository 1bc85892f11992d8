"""Tests for ``tidemark.sql``."""
