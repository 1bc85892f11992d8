"""Skew-resistant primitives for distributed processing."""
