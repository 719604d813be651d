"""Exceptions for errors that users can fix, as opposed to bugs in the code."""


class JobError(Exception):
    """Base class for errors that abort a job. The message describes the cause."""


class MissingInputError(JobError):
    """A required domain list, directory or index partition does not exist."""


class EmptyListError(JobError):
    """The domain list has no valid entries."""


class MissingColumnsError(JobError):
    """The index files are missing required columns."""


class OutputExistsError(JobError):
    """The output directory already exists and overwrite was not requested."""
