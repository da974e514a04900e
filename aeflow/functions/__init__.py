"""Column expressions built only from Spark's built-in functions.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; none of it runs Python per row.
"""

from aeflow.functions.codes import (
    SITE_NAMES, bucket_dose, bucket_dose_strict, decode_site, dose_bucket,
)
from aeflow.functions.text import (
    coalesce_concat, normalise_term, strip_empty_slots,
)
from aeflow.functions.display import format_number, mean_and_deviation, round_half_even

__all__ = [
    "SITE_NAMES", "bucket_dose", "bucket_dose_strict", "decode_site", "dose_bucket",
    "coalesce_concat", "normalise_term", "strip_empty_slots",
    "format_number", "mean_and_deviation", "round_half_even",
]
