"""Column expressions shared by the operators."""

from churnscope.functions.codes import clean_code, is_active, is_stopped
from churnscope.functions.curves import overlap_days

__all__ = ["clean_code", "is_active", "is_stopped", "overlap_days"]
