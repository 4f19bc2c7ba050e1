"""SQL quoting helpers for identifiers and literals that come from configuration."""


def identifier(name: str) -> str:
    """Quote a column or field name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping special characters."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def struct_of(*columns: str) -> str:
    """Combine columns into a struct that compares and sorts by each field in order."""
    return f"struct({', '.join(columns)})"
