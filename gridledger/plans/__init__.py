"""Batch jobs and the named queries built from them, each beside SQL stating its result."""
