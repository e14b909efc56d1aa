"""Data sources and sinks: topics, lakes, tables and scratch folders."""
