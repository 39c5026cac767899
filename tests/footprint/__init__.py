"""Tests for the shuffle, storage and memory footprint of jobs. All test data is synthetic."""
