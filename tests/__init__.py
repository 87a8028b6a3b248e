"""Tests for scoopflow."""
