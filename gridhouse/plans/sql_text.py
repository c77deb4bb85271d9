"""Quoting for the reference SQL that the plan modules state for their results."""


def text_literal(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def quoted_name(name: str) -> str:
    """A double-quoted SQL identifier, for column names with spaces and punctuation."""
    return '"' + name.replace('"', '""') + '"'
