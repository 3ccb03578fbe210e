"""Readers for the message topic, its stream and the spool archive."""
