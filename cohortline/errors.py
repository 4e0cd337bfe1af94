"""Exceptions that fail a job with a user-facing message."""


class StudyError(Exception):
    """Base class for all errors raised explicitly by this library."""


class MissingInputError(StudyError):
    """A required file, dataset or column is missing or incomplete."""


class UnusableInputError(StudyError):
    """The input exists but cannot be processed, such as a training set with only one class."""


class OutputConflictError(StudyError):
    """The output path contains data that must not be overwritten."""
