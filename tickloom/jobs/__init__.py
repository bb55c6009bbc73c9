"""Job entry points. Each job takes a store, writes to it atomically per table, and is safe to rerun.

Scheduling is left to an external orchestrator; `python -m tickloom` exposes the recurring jobs as commands.
"""
