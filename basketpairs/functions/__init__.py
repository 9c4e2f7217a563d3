"""Column expressions shared by the jobs."""
from basketpairs.functions.orders import normalized_status

__all__ = [
    "normalized_status",
]
