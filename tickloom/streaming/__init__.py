"""Streaming versions of the batch jobs, which process files as they arrive.

Each `start_*` function takes a store and a streaming DataFrame and returns the running query. Without a trigger
`interval`, the query processes the available data and stops; with one, such as "5 minutes", it keeps running.
Checkpoints are saved in the store, so a restarted query resumes with exactly-once semantics.
"""
