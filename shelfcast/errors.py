"""Exceptions that fail a job to prevent it from publishing incorrect results."""


class ShelfcastError(Exception):
    """Base class for this library's exceptions."""


class InputError(ShelfcastError):
    """An input table is missing, lacks a required column or has an invalid key."""


class StoreError(ShelfcastError):
    """A stored table is missing, incomplete or incompatible with the current run."""


class ModelError(ShelfcastError):
    """A model cannot be fitted to, or applied to, the given rows."""
