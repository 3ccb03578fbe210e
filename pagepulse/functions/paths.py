"""Dotted paths and literal key lists as variant paths."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagepulse.functions.values import is_missing, is_object


def key_path(keys: list[str]) -> str:
    """A variant path selecting each key literally, one level per key."""
    return "$" + "".join(f"[{json.dumps(k)}]" for k in keys)


def split_path(path: str) -> list[str]:
    return path.split(".")


def at_keys(doc: Column, keys: list[str]) -> Column:
    """Value under the keys, null when a key on the way is absent or a
    parent is not an object (JSON null, scalar, array)."""
    return F.try_variant_get(doc, key_path(keys), "variant")


def at_path(doc: Column, path: str) -> Column:
    """Value at a dotted path: the path splits at each dot."""
    return at_keys(doc, split_path(path))


def parent_chain_ok(doc: Column, keys: list[str]) -> Column:
    """Every key before the last leads to an object."""
    cond = is_object(doc)
    for i in range(1, len(keys)):
        cond = cond & is_object(at_keys(doc, keys[:i]))
    return cond


def empty_object() -> Column:
    return F.parse_json(F.lit("{}"))


def json_null() -> Column:
    return F.parse_json(F.lit("null"))


def _members(obj: Column) -> Column:
    return F.try_variant_get(obj, "$", "map<string,variant>")


def _no_members() -> Column:
    return F.create_map().cast("map<string,variant>")


def put(obj: Column, key: str, value: Column) -> Column:
    """Object ``obj`` with ``key`` set to ``value``, all other keys kept."""
    kept = F.map_filter(_members(obj), lambda k, _: k != F.lit(key))
    return F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(key), value)))


def set_path(doc: Column, keys: list[str], value: Column) -> Column:
    """Set a path in a document, creating missing parents.

    An object parent keeps its other keys; an absent parent, or one that is
    a scalar, an array or JSON null, becomes an empty object first.
    """
    base = F.when(is_object(doc), doc).otherwise(empty_object())
    if len(keys) == 1:
        return put(base, keys[0], value)
    child = F.try_variant_get(base, key_path(keys[:1]), "variant")
    return put(base, keys[0], set_path(child, keys[1:], value))


def set_paths(doc: Column, assignments: list[tuple[list[str], Column]], at: tuple[str, ...] = ()) -> Column:
    """Set several paths, none a prefix of another, rebuilding each object
    on the way once. Parents are created or replaced as in ``set_path``.

    Each object is read straight from ``doc``, at the keys ``at``. Reading it
    from its parent would work out the parent again for every use of it.
    """
    members: dict[str, Column] = {}
    deeper: dict[str, list[tuple[list[str], Column]]] = {}
    for keys, value in assignments:
        if len(keys) == 1:
            members[keys[0]] = value
        else:
            deeper.setdefault(keys[0], []).append((keys[1:], value))
    for key, sub in deeper.items():
        members[key] = set_paths(doc, sub, (*at, key))
    names = list(members)
    # Null where there is no object at these keys.
    found = F.try_variant_get(doc, key_path(list(at)), "map<string,variant>")
    kept = F.map_filter(found, lambda k, _: ~k.isin(*names))
    new = F.create_map(*[x for name in names for x in (F.lit(name), members[name])])
    return F.to_variant_object(F.map_concat(F.coalesce(kept, _no_members()), new))


__all__ = [
    "at_keys",
    "at_path",
    "empty_object",
    "is_missing",
    "json_null",
    "key_path",
    "parent_chain_ok",
    "put",
    "set_path",
    "set_paths",
    "split_path",
]
