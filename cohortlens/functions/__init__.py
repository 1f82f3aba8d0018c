"""Column expressions shared by the operators; every helper returns a built-in Spark ``Column``."""

from cohortlens.functions.numeric import is_close, nan_to_null, plain_number, safe_ratio
from cohortlens.functions.text import contains_any, is_blank, strip_text

__all__ = ["contains_any", "is_blank", "is_close", "nan_to_null", "plain_number", "safe_ratio", "strip_text"]
