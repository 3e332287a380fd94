"""Readers and writers of the quote store and the landed raw payloads."""
