"""Test suite for the library. All addresses, nodes and amounts are synthetic."""
