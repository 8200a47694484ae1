"""Text normalisation and tokenisation as Column expressions.

Cleaning is a chain of built-in ``regexp_replace`` calls, with one Arrow UDF for
Unicode NFKD, which Spark lacks. The patterns are written as explicit character
classes so Java's regex engine gives the same result as the Python rules they
restate (Java's ``.`` and ``\\s`` differ from Python's).
"""


from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split and \s see it on ASCII text: tab, line feed,
# vertical tab, form feed, carriage return, 0x1C-0x1F and space.
WHITESPACE_CLASS = r"[\x09-\x0d\x1c-\x20]"

URL = r"(?:https?://|www\.)[^\x09-\x0d\x1c-\x20]+"  # up to the next whitespace

# The cleaning steps after the spans are gone, in order: (pattern, replacement).
CLEAN_STEPS: tuple[tuple[str, str], ...] = (
    (r"[!-/:-@\[-`{-~]", ""),  # ASCII punctuation, _ and ' included
    (r"\n", " "),
    (r"\r", ""),
    (r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", ""),  # any word holding a digit
)


def without_spans(text: Column, opener: str, ends: str, closed: str, replacement: str) -> Column:
    """Replace each span from ``opener`` to the next closer on its line.

    The text is split after every closer and line feed (``ends``). A piece that
    ends in a closer then holds at most one span, from its first opener on, so an
    opener that is never closed is looked at once and long texts take linear time.
    """
    span = rf"(?s)\A([^{opener}]*+){opener}.*{closed}\z"
    pieces = F.transform(F.split(text, ends, -1), lambda piece: F.regexp_replace(piece, span, "$1" + replacement))
    return F.array_join(pieces, "")


def _nfkd_udf():
    # Built inside a function so the pickled closure carries no package import.
    import pyarrow as pa
    import pyarrow.compute as pc

    @F.arrow_udf("string")
    def nfkd(s: pa.Array) -> pa.Array:
        return pc.utf8_normalize(s, form="NFKD")

    return nfkd


_NFKD = None


def nfkd(col: Column) -> Column:
    """Unicode compatibility decomposition (NFKD) of a string column."""
    global _NFKD
    if _NFKD is None:
        _NFKD = _nfkd_udf()
    return _NFKD(col)


def clean_text(col: Column | str) -> Column:
    """Nine-step forum text normalisation.

    Lower-case; NFKD and drop non-ASCII; bracket spans to a space; URLs, tags and
    punctuation removed; line feeds to spaces, carriage returns removed; words
    holding a digit removed. Nothing is trimmed and spaces are never collapsed.
    Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    # Only text with non-ASCII characters needs NFKD. Other rows reach the Arrow
    # UDF as nulls, so Python sees (and Arrow ships) just the rows it changes.
    lowered = F.lower(c)
    c = F.coalesce(nfkd(F.when(lowered.rlike(r"[^\x00-\x7f]"), lowered)), lowered)
    c = F.regexp_replace(c, r"[^\x00-\x7f]", "")  # what NFKD left outside ASCII
    c = without_spans(c, r"\[", r"(?<=[\]\n])", r"\]", " ")
    c = F.regexp_replace(c, URL, "")
    c = without_spans(c, "<", r"(?<=\n)|(?<=>)(?!>)", ">", "")  # with any > right after
    for pattern, replacement in CLEAN_STEPS:
        c = F.regexp_replace(c, pattern, replacement)
    return c


def split_spaces(col: Column | str) -> Column:
    """Split on every single space; empty tokens are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def split_whitespace(col: Column | str) -> Column:
    """Split on runs of whitespace and drop empty tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, WHITESPACE_CLASS + "+", -1), lambda t: t != "")


def pairs(tokens: Column, n: int = 2) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space; fewer tokens give [].

    ``tokens`` should be a column reference: it is read inside the lambda.
    """
    return F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0))),
        lambda first, i: F.concat_ws(" ", first, *[F.get(tokens, i + j) for j in range(1, n)]),
    )


def text_length(col: Column | str) -> Column:
    """Characters in a (cleaned) text, leftover spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c)
