"""Exceptions raised when a load fails validation. Stored rows are left unchanged."""


class WarehouseError(Exception):
    """Base class for warehouse errors."""


class SchemaMismatch(WarehouseError):
    """A declared column is missing or has the wrong data type."""


class ConstraintViolation(WarehouseError):
    """Rows violate a key, accepted-values or other table constraint."""


class MissingPeriod(WarehouseError):
    """A load depends on a period that is missing or only partially written."""
