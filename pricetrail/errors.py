"""Exceptions that jobs raise to fail fast, before any invalid data is written."""


class PriceTrailError(Exception):
    """Base class for this library's errors."""


class BrokenSnapshotError(PriceTrailError):
    """A landed daily snapshot is missing a feed, or a feed is not a list of records."""


class ColumnMismatchError(PriceTrailError):
    """The incoming and existing data have different columns."""


class DamagedRecordError(PriceTrailError):
    """A master file that must be loaded in full has an invalid header or a malformed record."""


class KeyViolationError(PriceTrailError):
    """A strict load found rows with null or duplicate keys."""


class ServiceError(PriceTrailError):
    """The price service returned no usable response, even after retries."""


class StorageError(PriceTrailError):
    """A file system operation failed, or no shared directory is configured."""
