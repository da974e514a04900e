"""Per-report compat counting equals splitting the whole cohort string."""

from __future__ import annotations

import random
from collections import Counter

from aeflow.plans.symptom_text import compat_piece_counts

# Made-up symptom strings for the test; trailing spaces and comma-less texts
# make pieces straddle report boundaries.
PIECES = ["Chills", "Headache ", " Rash", "", " ", "Pain,", "Nausea  ", "x", "Fever , "]


def brute_force(rows):
    by_cohort = {}
    for vid, manu, dose, text in sorted(rows):
        by_cohort.setdefault((manu, dose), []).append(text)
    counts = Counter()
    for cohort, texts in by_cohort.items():
        joined = ",".join(texts).replace(" ,", "").lower()
        for piece in joined.split(","):
            counts[(cohort[0], cohort[1], piece)] += 1
    return counts


def random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for vid in rnd.sample(range(1, 5 * n), n):
        text = ", ".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 4)))
        if rnd.random() < 0.2:
            text = rnd.choice(["abc ", "x", " ", "q  "])
        rows.append((vid, rnd.choice(["A", "B"]), rnd.choice(["1", "2"]), text))
    return rows


def test_matches_brute_force(spark):
    for seed in range(4):
        rows = random_rows(seed, 60)
        df = spark.createDataFrame(rows, "vaers_id bigint, vax_manu string, vax_dose_series string, all_symptoms string")
        for width in (1, 7, 1 << 18):
            got = Counter({(r.vax_manu, r.vax_dose_series, r.cleaned_symptoms): r.symptom_count
                           for r in compat_piece_counts(df, bucket_width=width).collect()})
            assert got == brute_force(rows), (seed, width)
