"""Tests for hearthmap."""
