"""Column functions used across the operators."""

from tenantmap.functions.columns import (
    always_quoted,
    canonical_json,
    csv_field,
    empty_as_null,
    id_set,
    joined_list,
    path_base,
    strip_wrapping_quotes,
)

__all__ = [
    "always_quoted",
    "canonical_json",
    "csv_field",
    "empty_as_null",
    "id_set",
    "joined_list",
    "path_base",
    "strip_wrapping_quotes",
]
