"""Social listening analytics: friends' charts, taste similarity and artist adoption."""
