"""One spelling for the URLs that lead to one page, so that no other spelling slips past a rule.

This is the normalisation of RFC 3986, section 6.2.2, and beyond it what browsers and most servers
ignore. All of it is SQL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"(?s)\A(.*?://)([^/\\?#]*)([^?#]*)(.*)"
_PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"


def normalize_url(url: Column | str) -> Column:
    """A URL without user, port, final dots of the host, tabs, line breaks and spaces around it.

    Scheme and host are in lower case. Escaped letters, digits and ``-._~`` are written out, once,
    and the path's other escapes are in upper case. The path starts with ``/`` and has no
    backslashes, repeated slashes or ``.`` and ``..`` segments. Query and fragment stay as they are.

    Null stays null, a text without ``://`` is returned unchanged, and a URL is read whole.
    """
    bare = F.trim(F.translate(url, "\t\r\n", ""))
    scheme, authority, path, rest = (
        F.regexp_extract(bare, _URL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*+\z", "")
    site = F.lower(F.concat(scheme, F.rtrim(_decode_unreserved(host), F.lit("."))))
    resolved = _remove_dot_segments(_decode_unreserved(F.translate(path, "\\", "/")))
    unchanged = F.col(url) if isinstance(url, str) else url
    return F.when(bare.contains("://"), F.concat(site, resolved, rest)).otherwise(
        unchanged
    )


def _decode_unreserved(text: Column) -> Column:
    def rewrite(piece: Column) -> Column:
        escape = F.upper(F.substring(piece, 1, 3))
        character = F.char(F.conv(F.substring(piece, 2, 2), 16, 10).cast("int"))
        start = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(escape)
        rewritten = F.concat(start, F.substr(piece, F.lit(4)))
        return F.when(
            piece.rlike(rf"\A{_PERCENT_ESCAPE_PATTERN}"), rewritten
        ).otherwise(piece)

    return F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), rewrite), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    """Read from the right, every ``..`` is owed one of the names that are still to come."""

    def state(owed: Column, kept: Column) -> Column:
        return F.struct(owed.alias("owed"), kept.alias("kept"))

    def step(right: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), right)
            .when(segment == "..", state(right.owed + 1, right.kept))
            .when(right.owed > 0, state(right.owed - 1, right.kept))
            .otherwise(state(right.owed, F.concat(F.lit("/"), segment, right.kept)))
        )

    names = F.aggregate(
        F.reverse(F.split(path, "/")), state(F.lit(0), F.lit("")), step
    ).kept
    closing = F.when(
        F.substring_index(path, "/", -1).isin("", ".", ".."), "/"
    ).otherwise("")
    return F.when(path.rlike(r"/[./]|\A\z"), F.concat(names, closing)).otherwise(path)
