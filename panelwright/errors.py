"""Exceptions raised when a job cannot process its input or configuration."""


class PanelError(ValueError):
    """Base class for all errors explicitly raised by the library."""


class ConfigError(PanelError):
    """A setting is missing, unknown or out of range."""


class MissingInputError(PanelError):
    """A required input file or directory does not exist."""


class EmptyInputError(PanelError):
    """No data remains to process."""


class SchemaError(PanelError):
    """A table is missing required columns or has conflicting column names."""


class TooManyValuesError(PanelError):
    """A bounded list of values, such as a model's labels, exceeded its size limit."""


class UnreadableInputError(PanelError):
    """A required input file exists but could not be read."""


class ConvergenceError(PanelError):
    """A fit ran out of passes, so it is not known whether it has a finite solution."""
