"""Data and configuration errors that should surface to the scheduler as a failed run."""


class LoadError(RuntimeError):
    """Base class for errors raised by this library."""


class MissingColumnError(LoadError):
    """A table is missing a key or foreign-key column."""


class LossyTypeError(LoadError):
    """A declared column's input type cannot preserve the original source values."""


class SourceError(LoadError):
    """One or more sources could not be read."""


class TargetError(LoadError):
    """The output location cannot be used."""


class CardinalityError(LoadError):
    """A one-to-one cardinality constraint is violated."""


class ReconciliationError(LoadError):
    """Reconciliation found rows that are unaccounted for."""
