"""Reports by genre and by tag."""
