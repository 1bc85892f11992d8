"""Tests for ``tidemark.llm`` and the corpus pipeline."""
