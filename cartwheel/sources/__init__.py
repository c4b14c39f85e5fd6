"""Readers and writers for the application's tables."""

from cartwheel.sources.tables import SCHEMAS, read_table, load_user_log
