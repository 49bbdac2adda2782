"""Composed jobs: the feed and the reports built on its stages."""
