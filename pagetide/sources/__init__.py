"""Readers and writers for the feed, the topic, and the tables that the jobs maintain."""
