"""Canonical region codes for region values written in other forms.

Sources write the same region in several ways: other letter case, padding,
a missing dash (``DEHE``), letters from other scripts that look like Latin
ones, or the state's name.  ``canonical_region`` maps such a value to one of
the five codes, or to null when it names none of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.convert import strip_space
from lendlake.schemas import REGIONS

# Greek and Cyrillic capital letters that look like Latin capitals, and those Latin capitals.
LOOKALIKE_LETTERS = "ΑΒΕΗΙΚΜΝΟΡΤΥΧΖАВЕКМНОРСТУХЅІЈ"
LATIN_LETTERS = "ABEHIKMNOPTYXZABEKMHOPCTYXSIJ"

# State names, in German and English, of the five regions, upper-cased.
STATE_NAMES = {
    "NORDRHEIN-WESTFALEN": "DE-NW", "NORTH RHINE-WESTPHALIA": "DE-NW",
    "BAYERN": "DE-BY", "BAVARIA": "DE-BY",
    "BADEN-WÜRTTEMBERG": "DE-BW", "BADEN-WUERTTEMBERG": "DE-BW",
    "HESSEN": "DE-HE", "HESSE": "DE-HE",
    "SACHSEN": "DE-SN", "SAXONY": "DE-SN",
}


def canonical_region(value: str | Column) -> Column:
    """One of the five region codes for ``value``, or null when it names none of them.

    White space around the value is dropped, look-alike letters of other
    scripts become Latin, letter case is ignored, ``DE`` followed directly by
    the two-letter code gains its dash, and a state name becomes its code.
    """
    v = F.col(value) if isinstance(value, str) else value
    folded = F.translate(F.upper(strip_space(v)), LOOKALIKE_LETTERS, LATIN_LETTERS)
    dashed = F.regexp_replace(folded, r"^DE-?([A-Z]{2})$", "DE-$1")
    by_name = F.lit(None).cast("string")
    for name, code in STATE_NAMES.items():
        by_name = F.when(folded == name, F.lit(code)).otherwise(by_name)
    return F.when(dashed.isin(*REGIONS), dashed).otherwise(by_name)


def canonical_region_sql(column: str) -> str:
    """``canonical_region`` as a DuckDB SQL expression over ``column``, for reference queries."""
    space = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    folded = (f"translate(upper(trim({column}, {space})), "
              f"'{LOOKALIKE_LETTERS}', '{LATIN_LETTERS}')")
    dashed = f"regexp_replace({folded}, '^DE-?([A-Z]{{2}})$', 'DE-\\1')"
    names = " ".join(f"WHEN {folded} = '{name}' THEN '{code}'" for name, code in STATE_NAMES.items())
    regions = ", ".join(f"'{r}'" for r in REGIONS)
    return f"CASE WHEN {dashed} IN ({regions}) THEN {dashed} {names} END"
