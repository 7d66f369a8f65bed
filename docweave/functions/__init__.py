"""Column functions: text cleaning, keys, MIME types, parser output, vectors."""
from docweave.functions.keys import content_hash, search_id
from docweave.functions.text import (
    WS_CHARS,
    WS_CLASS,
    clean_text,
    is_blank,
    local_path,
    snake_case,
    ws_trim,
)
from docweave.functions.vectors import VECTOR_SIZE, is_valid_vector, norm, unit_vector, vector_issue

__all__ = [
    "VECTOR_SIZE",
    "WS_CHARS",
    "WS_CLASS",
    "clean_text",
    "content_hash",
    "is_blank",
    "is_valid_vector",
    "local_path",
    "norm",
    "search_id",
    "snake_case",
    "unit_vector",
    "vector_issue",
    "ws_trim",
]
