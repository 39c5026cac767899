"""Friend graph traversal for user discovery, and graph structure metrics."""
