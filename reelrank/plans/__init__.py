"""Composed jobs: the whole catalogue report and its command line."""
