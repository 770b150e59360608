"""Readers and writers. Readers declare their schema; writers refuse a path that already exists."""
