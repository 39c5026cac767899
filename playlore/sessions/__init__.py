"""Sessionization of back-to-back plays, and listening session analytics."""
