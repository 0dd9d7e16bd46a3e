"""Typed sources and sinks: catalogue tables, rating and feature files, versioned tables."""
