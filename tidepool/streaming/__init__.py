"""Structured Streaming helpers: run folders, runners, stateful operators."""
