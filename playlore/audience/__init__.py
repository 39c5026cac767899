"""Audience analytics: user activity, listening time, profiles and similarity."""
