"""Exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Base class for errors that a warehouse operator can act on."""


class InputError(WarehouseError):
    """Raised when a feed or table is missing or lacks required columns. Nothing has been written."""


class StrictValidationError(WarehouseError):
    """Raised when a strict refresh finds values that it cannot cast. The silver tables are left unchanged."""
