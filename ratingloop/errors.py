"""Exceptions for expected job failures."""


class JobError(RuntimeError):
    """Raised when a job cannot continue. The message describes the problem with its input or configuration."""


class ConcurrentModificationError(JobError):
    """Raised when another job modified the store first. No changes were committed, so it is safe to retry."""
