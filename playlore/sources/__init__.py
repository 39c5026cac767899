"""Data sources: exported tables and the music service's paginated histories and song lookups."""
