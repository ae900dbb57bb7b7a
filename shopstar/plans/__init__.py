"""Composite dataflows: the transform and load entry points, the whole batch
run, and the dashboard and report dataset sets."""
