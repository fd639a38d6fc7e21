"""Decoding of the nine positional purpose flags of an arrival declaration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the nine purpose flags, in flag order (flag 1 first).
PURPOSE_LABELS = [
    "#1 Loading / Unloading Cargo",
    "#2 Loading / Unloading Passengers",
    "#3 Taking Bunker",
    "#4 Taking Ship Supplies",
    "#5 Changing Crew",
    "#6 Shipyard Repair",
    "#7 Offshore Support",
    "#8 Not Used",
    "#9 Other Afloat Activities",
]
NO_PURPOSE = "No Purpose Specified"


def purpose_labels(purpose: Column) -> Column:
    """Labels of the flags that are exactly ``Y``, in flag order, joined by ``", "``.

    Flags after the ninth are ignored; null, empty or all-``N`` text gives the default label.
    The label list is a literal, so the whole expression folds into generated code.
    """
    flags = F.slice(F.split(F.coalesce(purpose, F.lit("")), ",", -1), 1, len(PURPOSE_LABELS))
    labels = F.array(*[F.lit(x) for x in PURPOSE_LABELS])
    chosen = F.filter(
        F.zip_with(flags, F.slice(labels, 1, F.size(flags)), lambda f, lab: F.when(f == F.lit("Y"), lab)),
        lambda x: x.isNotNull(),
    )
    return F.when(F.size(chosen) > 0, F.array_join(chosen, ", ")).otherwise(F.lit(NO_PURPOSE))
