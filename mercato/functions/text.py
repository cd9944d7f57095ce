"""Text cleaning for place names: display format, city repair and state names.

All functions build one column expression from built-in functions (regular
expressions, ``translate``, ``initcap`` and a literal map), so cleaning a
column is a projection that runs in the JVM without a Python round trip.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.functions.convert import trim_space

# Brazilian state codes and their full names without accents.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapa",
    "BA": "Bahia",
    "CE": "Ceara",
    "DF": "Distrito Federal",
    "ES": "Espirito Santo",
    "GO": "Goias",
    "MA": "Maranhao",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Para",
    "PB": "Paraiba",
    "PE": "Pernambuco",
    "PI": "Piaui",
    "PR": "Parana",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondonia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "Sao Paulo",
    "TO": "Tocantins",
}

# Accented letters and their plain forms, position by position.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def display_city(col: Column | str) -> Column:
    """One display format: single spaces, trimmed, each word capitalised.

    Accents and other characters are kept; NULL stays NULL.
    """
    return F.initcap(F.trim(F.regexp_replace(_c(col), r"\s+", " ")))


def expand_state(col: Column | str) -> Column:
    """Full unaccented state name for a code (trimmed, upper-cased).

    Unknown codes and NULL pass through unchanged.
    """
    c = _c(col)
    names = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_NAMES.items())])
    return F.coalesce(F.try_element_at(names, F.upper(trim_space(c))), c)


def clean_city(col: Column | str) -> Column:
    """Repair a noisy city name by eight ordered rules on the lower-cased text.

    1. NULL stays NULL.
    2. ``%26apos%3b``, ``&apos;`` and ``&#39;`` become an apostrophe; then
       ``%xx`` escapes, ``&name;`` entities and runs of dots are removed.
    3. Backtick, acute accent and right single quote become an apostrophe;
       ``£ ³ º ª ° *`` are removed.
    4. Accented letters lose their accents.
    5. Digits are removed.
    6. Everything from the first comma, opening parenthesis or hyphen is cut.
    7. White space runs, line breaks included, become one space.
    8. Leading characters outside a-z are removed and the ends trimmed.

    An empty result is NULL.
    """
    s = F.lower(_c(col))
    s = F.regexp_replace(s, r"%26apos%3b|&apos;|&#39;", "'")
    s = F.regexp_replace(s, r"%[0-9a-f]{2}|&[a-z]+;|\.{2,}", "")
    s = F.regexp_replace(s, "[`´’]", "'")
    s = F.regexp_replace(s, "[£³ºª°*]", "")
    s = F.translate(s, ACCENTED, PLAIN)
    s = F.regexp_replace(s, "[0-9]", "")
    s = F.regexp_replace(s, r"(?s)[,(\-].*", "")
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.trim(F.regexp_replace(s, "^[^a-z]+", ""))
    return F.when(s != "", s)
