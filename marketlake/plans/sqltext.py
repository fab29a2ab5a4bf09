"""Composing self-contained reference SQL from named sub-queries."""

from __future__ import annotations


def with_views(body: str, **views: str) -> str:
    """Prefix ``body`` with one common table expression per named sub-query.

    Sub-queries are given in dependency order; each may use the ones before.
    """
    if not views:
        return body.strip()
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views.items())
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
