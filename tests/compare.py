"""Result comparison helpers for tests: typed values normalised, order kept only where it matters."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def norm(v, places: int | None = None):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        d = Decimal(str(v))
        return d.quantize(Decimal(1).scaleb(-places)) if places is not None else d.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict(), places)
    return v


def rows(values, places: int | None = None):
    return [tuple(norm(x, places) for x in r) for r in values]


def _sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a, b, ordered: bool = False, places: int | None = None) -> tuple[bool, str]:
    ra, rb = rows(a, places), rows(b, places)
    if not ordered:
        ra, rb = sorted(ra, key=_sort_key), sorted(rb, key=_sort_key)
    if ra == rb:
        return True, ""
    extra = [r for r in ra if r not in rb][:5]
    missing = [r for r in rb if r not in ra][:5]
    return False, f"{len(ra)} vs {len(rb)} rows; only left: {extra}; only right: {missing}"
