"""Tests for ``tidemark.distributed``."""
