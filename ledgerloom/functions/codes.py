"""Code tables applied as literal map lookups (no join, no shuffle)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import as_col

# State ids of the address extract and the three-letter state codes of the
# address master, in id order (01 to 16).  Id 17 and blank ids are excluded
# before recoding.
STATE_CODES: dict[str, str] = {
    "01": "JOH", "02": "KED", "03": "KEL", "04": "MEL",
    "05": "NEG", "06": "PAH", "07": "PUL", "08": "PRK",
    "09": "PER", "10": "SAB", "11": "SAR", "12": "SEL",
    "13": "TER", "14": "KUL", "15": "LAB", "16": "PUT",
}

# State ids that the address jobs drop before matching.
EXCLUDED_STATE_ID = "17"

# Country written on every extract address.
HOME_COUNTRY = "MALAYSIA"


def map_code(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Look a value up in a small literal table; unknown or NULL values give ``default``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(lookup, as_col(c))
    return hit if default is None else F.coalesce(hit, F.lit(default))
