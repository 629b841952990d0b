"""Column expressions shared by the operators: hashing, dates and text."""

from .dates import is_iso_datetime, parse_law_date
from .hashing import md5_mod, md5_key

__all__ = ["is_iso_datetime", "parse_law_date", "md5_mod", "md5_key"]
