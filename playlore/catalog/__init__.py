"""Song catalogue refresh, repair, change tracking and play matching."""
