"""Column -> Column functions: native Spark expressions applied to whole tables."""

from termtally.functions.text import (
    DIGITS_ONLY_PATTERN,
    TOKEN_PATTERN,
    fold_case,
    is_digits_only,
    is_single_token,
    tokenize,
)
from termtally.functions.urls import (
    category_from_url,
    strip_fragment,
    url_kind,
    url_origin,
    url_path,
)

__all__ = [
    "DIGITS_ONLY_PATTERN",
    "TOKEN_PATTERN",
    "category_from_url",
    "fold_case",
    "is_digits_only",
    "is_single_token",
    "strip_fragment",
    "tokenize",
    "url_kind",
    "url_origin",
    "url_path",
]
