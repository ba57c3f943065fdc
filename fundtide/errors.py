"""Exceptions raised for invalid or insufficient job input."""


class InputError(ValueError):
    """Raised when the input is missing required columns, files or rows."""
