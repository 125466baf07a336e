"""Readers of landed tables and logs, retry-safe sinks, broadcasts with checked size and the job workspace."""
