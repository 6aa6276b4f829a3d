"""Spark jobs that turn crawled shop pages into a catalogue history and report on it."""
