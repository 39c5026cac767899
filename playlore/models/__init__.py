"""Models trained on plays. Data that scales with users or songs stays in distributed tables."""
