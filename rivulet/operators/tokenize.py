"""Lines to one row per token, with the token's position in its line.

``how`` picks the splitting rule (see ``rivulet.functions.text``):

* ``"sql"``      every single space separates, all pieces kept;
* ``"space"``    single spaces separate, empty pieces at the end dropped;
* ``"nonword"``  runs of non-ASCII-word characters separate, empty pieces at
  the end dropped.

NULL text gives no rows.  Works on batch and streaming frames (``explode`` is
stateless).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import nonword_split, split_dropping_trailing, sql_split

SPLITTERS = {
    "sql": lambda c: sql_split(c, " "),
    "space": lambda c: split_dropping_trailing(c, " "),
    "nonword": nonword_split,
}


def split_tokens(text: Column | str, how: str = "sql") -> Column:
    """Array of tokens of ``text`` under the rule ``how``."""
    c = F.col(text) if isinstance(text, str) else text
    return SPLITTERS[how](c)


def tokenize(
    df: DataFrame,
    text: Column | str,
    how: str = "sql",
    keep: tuple[str, ...] = (),
    token: str = "token",
    pos: str | None = "pos",
) -> DataFrame:
    """One row per token of ``text``: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    tokens = split_tokens(text, how)
    if pos is None:
        return df.select(*keep, F.explode(tokens).alias(token))
    return df.select(*keep, F.posexplode(tokens).alias(pos, token))


def message_text(col: str = "value") -> Column:
    """Message-log bytes decoded as UTF-8 text (NULL stays NULL)."""
    return F.col(col).cast("string")
