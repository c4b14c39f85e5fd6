"""Glob patterns as anchored Java regular expressions.

Rules: ``*`` any run of characters, ``?`` one character, ``[abc]`` a listed character,
``[a-z]`` a range (a reversed range is swapped), ``[^x]`` any but, and a backslash makes the
next character literal.  Matching is case-sensitive and covers the whole text.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _literal(ch: str) -> str:
    return re.escape(ch) if ch not in "\n" else "\\n"


def _class_char(ch: str) -> str:
    return "\\" + ch if ch in "\\^]-[&" else ch


def glob_to_regex(pattern: str) -> str:
    """An anchored, DOTALL regex equivalent to the glob ``pattern``."""
    out = ["(?s)^"]
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "\\" and i + 1 < n:
            i += 1
            out.append(_literal(pattern[i]))
        elif ch == "[":
            j = i + 1
            negate = j < n and pattern[j] == "^"
            if negate:
                j += 1
            items = []
            while j < n and pattern[j] != "]":
                if pattern[j] == "\\" and j + 1 < n:
                    j += 1
                    items.append(_class_char(pattern[j]))
                    j += 1
                elif j + 2 < n and pattern[j + 1] == "-" and pattern[j + 2] != "]":
                    lo, hi = pattern[j], pattern[j + 2]
                    if pattern[j + 2] == "\\" and j + 3 < n:
                        hi = pattern[j + 3]
                        j += 1
                    if lo > hi:
                        lo, hi = hi, lo
                    items.append(f"{_class_char(lo)}-{_class_char(hi)}")
                    j += 3
                else:
                    items.append(_class_char(pattern[j]))
                    j += 1
            body = "".join(items)
            if negate:
                out.append(f"[^{body}]" if body else ".")
            else:
                out.append(f"[{body}]" if body else "(?!)")
            i = j  # at the closing bracket, or the end for an unterminated class
        else:
            out.append(_literal(ch))
        i += 1
    out.append(r"(?![\s\S])")
    return "".join(out)


def glob_match(text: Column, pattern: str) -> Column:
    """Whether the whole ``text`` matches a literal glob ``pattern``."""
    return F.regexp_like(text, F.lit(glob_to_regex(pattern)))


@pandas_udf(StringType())
def glob_regex(patterns: pd.Series) -> pd.Series:
    """Convert a column of glob patterns (a small dimension table) to regexes."""
    return patterns.map(lambda p: None if p is None else glob_to_regex(p))
