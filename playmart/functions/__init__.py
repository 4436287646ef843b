"""Column expressions and id assignment."""

from playmart.functions import casts, ids, time

__all__ = ["casts", "ids", "time"]
