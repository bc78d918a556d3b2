"""Incremental jobs that process data received since their last run."""
