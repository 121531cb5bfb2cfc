"""Exceptions that callers may want to handle separately from Spark errors."""


class MissingColumnsError(ValueError):
    """An input is missing a required column."""


class ConstraintError(ValueError):
    """Rows violate a constraint of the target table."""


class OutdatedTableError(RuntimeError):
    """A stored table no longer matches its model, and rebuilding it is not allowed."""


class RowCountError(RuntimeError):
    """A rewrite would have dropped or duplicated rows."""


class WarehouseBusyError(RuntimeError):
    """Another job is writing to the warehouse."""
