"""Tests for ``tidemark.streaming``."""
