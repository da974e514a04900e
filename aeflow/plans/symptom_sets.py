"""Which symptoms are reported together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.operators.cleaning import filter_vaccine_type
from aeflow.plans.signals import report_terms
from aeflow.session import new_work_dir
from aeflow.sources.results import snapshot

SETS_AT_ONCE = 1000


def symptom_sets(symptoms: DataFrame, vaccines: DataFrame, one_in: int = 100,
                 vaccine_type: str = "COVID19") -> DataFrame:
    """Every set of two or more terms that at least one in ``one_in`` reports names together.

    ``lift`` is how much more often the terms come together than they would if
    reports named them independently.  Output: ``terms, reports, lift``.

    Sets are found by size.  A set can only be this frequent if all sets with one
    term less are, so each pass over the reports counts few sets.
    """
    spark = symptoms.sparkSession
    covid = filter_vaccine_type(vaccines, vaccine_type).select("vaers_id")
    named = snapshot(report_terms(symptoms).join(covid, "vaers_id", "left_semi")
                     .groupBy("vaers_id").agg(F.collect_list("cleaned_symptoms").alias("terms")).select("terms"),
                     new_work_dir(spark, "named-terms"))
    everyone = named.count()
    # Few terms can be this frequent: at most one_in times the terms of an average report.
    alone = {r.term: r.reports for r in named.select(F.explode("terms").alias("term")).groupBy("term")
             .agg(F.count("*").alias("reports")).where(F.col("reports") * one_in >= everyone).collect()}
    terms = sorted(alone)
    numbered = snapshot(named.mapInArrow(_numbered(terms), "terms array<int>"), new_work_dir(spark, "frequent-terms"))
    found, sets = [], [(i,) for i in range(len(terms))]
    while sets := _one_more(sets):
        counts = numbered.mapInArrow(_counted(sets, len(terms)), "at int, n long").groupBy("at").agg(F.sum("n").alias("n"))
        frequent = {r["at"]: r.n for r in counts.where(F.col("n") * one_in >= everyone).collect()}
        sets = [sets[at] for at in sorted(frequent)]
        found += [([terms[i] for i in s], frequent[at]) for s, at in zip(sets, sorted(frequent))]
    shares = F.create_map(*[F.lit(x) for term in terms for x in (term, alone[term] / everyone)])
    by_chance = F.aggregate("terms", F.lit(1.0), lambda share, term: share * F.col("alone")[term])
    return (spark.createDataFrame(found, "terms array<string>, reports long")
            .withColumn("alone", shares.cast("map<string,double>"))
            .select("terms", "reports", (F.col("reports") / F.lit(everyone) / by_chance).alias("lift")))


def _one_more(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one term more of which every part with one term less is in ``sets``, themselves in order."""
    known, by_start = set(sets), {}
    for s in sets:
        by_start.setdefault(s[:-1], []).append(s[-1])
    return [more for start, ends in by_start.items() for pair in combinations(ends, 2) for more in [(*start, *pair)]
            if all(more[:i] + more[i + 1:] in known for i in range(len(more)))]


def _numbered(terms: list[str]):
    """Each report's frequent terms by number, for reports with two or more."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.string())
        for batch in batches:
            named = batch.column("terms")
            numbers = pc.index_in(named.flatten().cast(pa.string()), known)
            kept = np.asarray(numbers.is_valid())
            report = np.asarray(pc.list_parent_indices(named))[kept]
            sizes = np.bincount(report, minlength=len(named))
            values = np.asarray(numbers.drop_null())[sizes[report] > 1]
            ends = np.append(0, np.cumsum(sizes[sizes > 1]))
            yield pa.RecordBatch.from_pydict({"terms": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))})
    return number


def _counted(sets: list[tuple[int, ...]], n_terms: int):
    """(at, n): how many reports name all terms of the set at that place."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, total = np.array(sets), np.zeros(len(sets), np.int64)
        for batch in batches:
            named = batch.column("terms")
            # One row of bits per term, one bit per report.
            names = np.zeros((n_terms, -(-len(named) // 64) * 64), bool)
            names[np.asarray(named.flatten()), np.asarray(pc.list_parent_indices(named))] = True
            bits = np.packbits(names, axis=1).view(np.uint64)
            for a in range(0, len(sets), SETS_AT_ONCE):
                some = members[a:a + SETS_AT_ONCE]
                together = bits[some[:, 0]]
                for place in range(1, some.shape[1]):
                    together &= bits[some[:, place]]
                total[a:a + len(some)] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(sets)), pa.int32()), "n": total})
    return count
