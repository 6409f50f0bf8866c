"""Age bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (label, inclusive lower bound) for each age band; the first band has no lower bound.
AGE_BANDS = (
    ("<18", None),
    ("18-24", 18),
    ("25-34", 25),
    ("35-44", 35),
    ("45-54", 45),
    (">=55", 55),
)

UNKNOWN = "(unknown)"


def age_band(age: Column) -> Column:
    """Return the age band label for `age`, or null if `age` is null."""
    labels = F.array(*[F.lit(label) for label, _ in AGE_BANDS])
    band_index = sum(
        (age >= lower_bound).cast("int") for _, lower_bound in AGE_BANDS[1:]
    )
    return F.get(labels, band_index)


def fill_unknown(attribute: Column) -> Column:
    """Replace a null profile attribute with the `UNKNOWN` placeholder used in reports."""
    return F.coalesce(attribute, F.lit(UNKNOWN))
