"""Column expressions that split text the way the line protocols require.

Three splitting rules are in use, and they differ only at the edges:

* ``sql_split`` keeps every piece, empty ones included, like SQL ``split``:
  ``'a  b '`` gives ``a, '', b, ''`` and ``' '`` gives ``'', ''``.
* ``split_dropping_trailing`` follows the JVM ``String.split`` rule: pieces are
  cut at every match, then empty pieces at the end are removed.  A leading
  separator still gives one empty first piece, ``''`` gives ``''``, and a
  non-empty text made only of separators gives no piece at all.
* ``nonword_split`` is ``split_dropping_trailing`` at runs of characters other
  than ASCII letters, digits and underscore, so accented letters separate words
  (``'naïve'`` gives ``na, ve``).

All of them are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not ASCII word characters.
NONWORD_RUN = r"[^A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_split(text: Column | str, sep: str = " ") -> Column:
    """Split at every single occurrence of ``sep`` (a regex), keeping all pieces."""
    return F.split(_col(text), sep)


def split_dropping_trailing(text: Column | str, sep: str) -> Column:
    """Split at every ``sep``, one plain character, and drop empty pieces at the end."""
    t = _col(text)
    stripped = F.rtrim(t, F.lit(sep))
    return (
        F.when(t.isNull(), F.lit(None))
        .when((stripped == "") & (t != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, f"[{sep}]"))
    )


def nonword_split(text: Column | str) -> Column:
    """Split at runs of non-word characters (ASCII word characters only).

    A run is one separator, so at most the last piece is empty, and the first
    one too if the text is a single run.
    """
    t = _col(text)
    pieces = F.split(t, NONWORD_RUN)
    kept = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    return F.when(t == "", pieces).when(kept == F.array(F.lit("")), F.array().cast("array<string>")).otherwise(kept)


def csv_fields(text: Column | str) -> Column:
    """Comma-separated fields with trailing empty fields dropped."""
    return split_dropping_trailing(text, ",")


def trim_control(text: Column | str) -> Column:
    """Strip characters up to U+0020 (space, tab, CR, LF and other controls) at both ends."""
    return F.btrim(_col(text), F.lit("".join(map(chr, range(0x21)))))
