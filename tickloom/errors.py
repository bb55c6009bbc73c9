"""Exceptions that job callers are expected to handle."""


class JobError(Exception):
    """A non-retryable job failure: rerunning on the same input will not help."""


class NoDataError(JobError):
    """A job found no rows to process."""


class ModelNotFoundError(JobError):
    """No saved model could be loaded for the given name."""


class ModelReadError(RuntimeError):
    """A saved model may exist but could not be read."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table first. This write changed nothing and is safe to retry."""
