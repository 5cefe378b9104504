"""Text rules for names, homepages, links, shortcodes and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def owner_part(name) -> Column:
    """Text before the first '/', or '' when the name has none."""
    name = _col(name)
    return F.when(F.instr(name, "/") > 0, F.substring_index(name, "/", 1)).otherwise(F.lit(""))


def short_name(name) -> Column:
    """Text between the first and second '/', or '' when absent."""
    return F.split_part(_col(name), F.lit("/"), F.lit(2))


def hashid(name) -> Column:
    """First 12 hex digits of the MD5 of the UTF-8 name; names screenshot files."""
    return F.substring(F.md5(_col(name)), 1, 12)


def project_url(name, site: str = "https://github.com") -> Column:
    """The project's page on the code host."""
    return F.concat(F.lit(site.rstrip("/") + "/"), _col(name))


def asset_path(folder: str, hashid, page, ext: str) -> Column:
    """Path of a screenshot asset: static/github/<folder>/<hashid>.<page>.<ext>."""
    return F.concat(F.lit(f"static/github/{folder}/"), _col(hashid), F.lit("."), _col(page),
                    F.lit(f".{ext}"))


def iso_date(c) -> Column:
    """A date or timestamp as 'YYYY-MM-DD' text, as reports show it."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def screenshot_page(homepage) -> Column:
    """The page a project's thumbnail shows: its homepage if it has one, else its README."""
    return F.when(_col(homepage) != F.lit(""), F.lit("hp")).otherwise(F.lit("readme"))


def normalize_homepage(homepage) -> Column:
    """Prefix 'http://' to bare host names, then blank values of 250+ characters."""
    h = _col(homepage)
    prefixed = F.when(
        h.contains(".") & ~h.contains(" ") & ~h.startswith("http"),
        F.concat(F.lit("http://"), h),
    ).otherwise(h)
    return F.when(F.length(prefixed) >= 250, F.lit("")).otherwise(prefixed)


# How a web address begins: with a scheme, or as the name of a web server.
_SCHEME_OR_WWW = "(?:[0-9A-Za-z_-]+:/|www[.])"


def extract_url(text) -> Column:
    """The first web address in ``text``, or '' when there is none.

    From its beginning, an address runs up to white space, a parenthesis or an angle bracket. A word in
    parentheses right behind it belongs to it. Otherwise punctuation at its end doesn't, except for '/'.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(f"({_SCHEME_OR_WWW}[^()<>\\s\\p{{Z}}]+)([(][0-9A-Za-z_]+[)])?"), 0)
    trimmed = F.transform(runs, lambda run: F.when(run.endswith(")"), run).otherwise(
        F.regexp_replace(run, r"[\p{Punct}\p{P}&&[^/]]+$", "")))
    addresses = F.filter(trimmed, lambda run: run.rlike(f"^{_SCHEME_OR_WWW}.."))
    return F.coalesce(F.get(addresses, F.lit(0)), F.when(_col(text).isNotNull(), F.lit("")))


# A README link in a stored project page, at the root or one folder deep:
# href="/owner/name/blob/branch/[folder/]readme[.ext]"; only 'readme' may be in any letter case.
README_PATTERN = r'href="(/[^/]+/[^/]+/blob/[^/]+/(?:[^/]+/)?(?i:readme)(?:\.[^"]*)?)"'


def readme_path(html) -> Column:
    """The leftmost README link path in a page, or null when there is none."""
    return F.nullif(F.regexp_extract(_col(html), README_PATTERN, 1), F.lit(""))


def ordinal(n) -> Column:
    """1st, 2nd, 3rd, 4th; 'th' whenever n mod 100 is 10 to 20."""
    n = _col(n)
    teen = (n % 100 >= 10) & (n % 100 <= 20)
    last = n % 10
    suffix = (F.when(teen, F.lit("th"))
              .when(last == 1, F.lit("st"))
              .when(last == 2, F.lit("nd"))
              .when(last == 3, F.lit("rd"))
              .otherwise(F.lit("th")))
    return F.concat(n.cast("string"), suffix)


def thousands(n) -> Column:
    """Whole number with comma thousands separators; null counts as 0."""
    return F.format_number(F.coalesce(_col(n), F.lit(0)).cast("long"), 0)


def project_label(name) -> Column:
    """Short name for long project names (25+ characters), else the full name."""
    name = _col(name)
    after_slash = F.substring(name, F.instr(name, "/") + 1, 1 << 30)
    return F.when(F.length(name) >= 25, after_slash).otherwise(name)


def release_label(name, tag) -> Column:
    """The release name, or its tag when the name is empty, cut to 24 characters."""
    name, tag = _col(name), _col(tag)
    chosen = F.when(F.coalesce(name, F.lit("")) != F.lit(""), name).otherwise(tag)
    return F.substring(chosen, 1, 24)


def short_description(description, width: int = 170) -> Column:
    """Cut a description to ``width`` characters at a word boundary, adding '...'."""
    d = _col(description)
    cut = F.regexp_replace(F.substring(d, 1, width + 1), r"\s+\S*$", "")
    return F.when(F.length(d) <= width, d).otherwise(F.concat(cut, F.lit("...")))


def shortcode_names(text) -> Column:
    """Candidates for ':name:' shortcodes, found left to right without overlap."""
    return F.array_distinct(F.regexp_extract_all(_col(text), F.lit(":([^:]+):"), 1))


def expand_shortcodes(text, images: Column) -> Column:
    """Replace every occurrence of the given shortcodes by an image.

    ``images`` is an array of (name, path); null leaves the text as it is.
    """
    def step(acc, image):
        tag = F.concat(F.lit('<img alt="'), image["name"], F.lit('" src="/'), image["path"], F.lit('">'))
        return F.replace(acc, F.concat(F.lit(":"), image["name"], F.lit(":")), tag)

    text = _col(text)
    return F.when(images.isNull(), text).otherwise(F.aggregate(images, text, step))
