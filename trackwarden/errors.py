"""Exceptions for job failures that the user can fix."""


class JobError(Exception):
    """A job cannot run as requested. The message explains why, so no traceback is needed."""


class InvalidInputError(JobError):
    """Input files are missing or do not have the declared columns."""


class CheckConfigError(JobError):
    """A check definition or override is invalid."""


class TableNotBuiltError(JobError):
    """A required table is missing from the warehouse, or the warehouse is only partially built."""


class ConcurrentWriteError(JobError):
    """Another job wrote to the same table concurrently and committed first."""
