"""Validation errors that fail a job before it publishes incorrect results."""


class SchemaMismatchError(ValueError):
    """A table's columns do not match the expected schema."""


class RowCountMismatchError(RuntimeError):
    """Rows were dropped or duplicated between two steps of a job."""


def require_count(description: str, actual: int, expected: int) -> None:
    """Raise ``RowCountMismatchError`` if the actual and expected row counts differ."""
    if actual != expected:
        raise RowCountMismatchError(
            f"{description}: found {actual} rows, expected {expected}"
        )
