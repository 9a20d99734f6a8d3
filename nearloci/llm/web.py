"""Column expressions for parsing HTML and URLs. All run in linear time and return null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-level labels used under country-code TLDs, as in example.co.uk.
SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def extract_visible_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles, navigation and footers from HTML.

    As in a browser, an unclosed comment, script or style extends to the end of the page. If a ``nav`` or ``footer``
    element isn't closed before the next one opens, only its tag is removed.
    """
    hidden_pattern = r"!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
    boilerplate_pattern = r"(nav|footer)(?=[\s/>])(?>.*?(?=</?\2[\s/>]|\z))</\2\s*>"
    return F.regexp_replace(
        html,
        rf"(?is)<(?:{hidden_pattern}|{boilerplate_pattern}|[^<>]*+>)|&#?\w{{1,32}};",
        " ",
    )


def extract_html_language(html: Column) -> Column:
    """Extract the language tag from the ``html`` element, falling back to a ``Content-Language`` meta element."""
    attribute_pattern = (
        r"html\b[^<>]*?[\s:]lang|meta\b(?=[^<>]*content-language)[^<>]*?\scontent"
    )
    tag = F.regexp_extract(
        html, rf"""(?i)<(?:{attribute_pattern})\s*+=\s*+["']?\s*+([A-Za-z][\w-]*)""", 1
    )
    return F.nullif(tag, F.lit(""))


def primary_language(tag: Column) -> Column:
    """Return the primary language subtag, e.g. ``en`` for ``en-GB``, or null if empty or ``und`` (undetermined)."""
    return F.regexp_substr(F.lower(F.trim(tag)), F.lit(r"^(?!und\b)[a-z]+"))


def extract_host(url: Column) -> Column:
    host = F.regexp_extract(
        url, r"^\s*+(?:[A-Za-z][\w+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.btrim(F.lower(host), F.lit(".")), F.lit(""))


def extract_registered_domain(host: Column) -> Column:
    """Extract the registered domain from a hostname, using a heuristic instead of the Public Suffix List."""
    has_second_level = host.rlike(
        rf"\.(?:{'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}$"
    )
    return F.when(has_second_level, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, or null for a single-label hostname."""
    return F.when(host.contains("."), F.substring_index(host, ".", -1))
