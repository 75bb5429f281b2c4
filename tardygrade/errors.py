"""Exception raised by jobs for invalid input."""


class InputError(ValueError):
    """An input is missing, unreadable or too small for the job. The message identifies which."""
