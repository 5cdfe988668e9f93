"""Best-fit assignment of stays to vacancies, processing identical intervals in bulk."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from innledger.operators.keys import number_rows
from innledger.sources.scratch import Scratch


def assign_stays_to_vacancies(
    intervals: DataFrame,
    pool_cols: Sequence[str],
    stay_col: str,
    owner_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Return each stay that fits a remaining vacancy in its pool, with that vacancy's owner.

    An interval spans the day numbers ``begins`` to ``ends``. It is a stay if ``stay_col`` is set,
    and a vacancy if ``owner_col`` is set.

    Stays are processed in arrival order, shortest first, and each gets the earliest-ending vacancy
    that fits. Identical intervals are interchangeable, so tasks operate on their counts: the work
    is bounded by the date range, regardless of how many rooms and stays a pool has. Individual
    stays and vacancies are then joined back by row number.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def assign_best_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, available, occupied = None, [], []
        for batch in batches:
            assignments = []
            for *pool_key, start, is_stay, end, first_id, count in zip(
                *batch.to_pydict().values()
            ):
                if pool_key != current_pool:
                    current_pool = pool_key
                    available = []
                    occupied = []
                if not is_stay:
                    insort(available, (end, first_id, count))
                    continue
                while occupied and occupied[0][0] <= start:
                    insort(available, heappop(occupied)[1])
                best_fit_index = bisect_left(available, (end,))
                while count and best_fit_index < len(available):
                    vacancy_end, vacancy_id, capacity = available.pop(best_fit_index)
                    assigned = min(capacity, count)
                    if assigned < capacity:
                        available.insert(
                            best_fit_index,
                            (vacancy_end, vacancy_id + assigned, capacity - assigned),
                        )
                    heappush(occupied, (end, (vacancy_end, vacancy_id, assigned)))
                    assignments.append(
                        {"stay": first_id, "run": vacancy_id, "count": assigned}
                    )
                    first_id = first_id + assigned
                    count = count - assigned
            if assignments:
                yield pa.RecordBatch.from_pylist(assignments)

    group_cols = [*pool_cols, "begins", "is_stay", "ends"]
    flagged = intervals.withColumn("is_stay", col(stay_col).isNotNull())
    numbered = number_rows(
        flagged, [*group_cols, stay_col, owner_col], "number", scratch
    )
    counts = numbered.groupBy(*group_cols).agg(
        F.min("number").alias("first"), F.count("*")
    )
    matches = (
        counts.repartition(*pool_cols)
        .sortWithinPartitions("first")
        .mapInArrow(assign_best_fit, "stay bigint, run bigint, count bigint")
        .selectExpr("*", "explode(sequence(0, count - 1, 1000)) AS part")
        .selectExpr(
            "*", "explode(sequence(part, least(part + 999, count - 1))) AS place"
        )
        .selectExpr("stay + place AS _stay", "run + place AS _run")
    )
    stays = numbered.where("is_stay").selectExpr("number AS _stay", stay_col)
    vacancies = numbered.where("NOT is_stay").selectExpr("number AS _run", owner_col)
    return (
        matches.join(stays, "_stay").join(vacancies, "_run").select(stay_col, owner_col)
    )
