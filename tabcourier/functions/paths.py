"""Object paths: folder, base name, stem, extension and output keys as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def folder(path: Column) -> Column:
    """Text before the last '/', '' when there is none."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def top_folder(path: Column, depth: int = 2) -> Column:
    """The first ``depth`` '/'-separated segments joined by '/' (the whole path when shorter)."""
    return F.substring_index(path, "/", depth)


def extension(path: Column) -> Column:
    """The base name from its last '.', '' when it has none; case is kept."""
    return F.regexp_extract(base_name(path), r"(\.[^.]*)$", 1)


def stem(path: Column) -> Column:
    """The base name without its extension."""
    return F.regexp_replace(base_name(path), r"\.[^.]*$", "")


def ancestor_folders(path: Column) -> Column:
    """Every proper ancestor folder of a path: 'a/b/c.csv' gives ['a', 'a/b']."""
    segs = F.split(path, "/")
    n = F.size(segs)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(segs, 1, i), "/"),
    )


def object_key(*parts: Column | str, ext: str = "") -> Column:
    """Join path parts with '/' and append ``ext``; NULL when any part is NULL, empty or has a '.' or '..' segment."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    key = F.concat(F.concat_ws("/", *cols), F.lit(ext))
    bad = F.lit(False)
    for c in cols:
        bad = bad | c.isNull() | (c == F.lit("")) | c.rlike(r"(^|/)\.\.?(/|$)")
    return F.when(~bad, key)
