"""Features of each day from only the sales that had been delivered when the day came."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.spec import DEFAULT_FEATURES, PARTIAL, FeatureSpec

ROWS_PER_TASK = 50_000  # deliveries that one task reads, about


def _whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, which are sorted by SKU, cut between SKUs only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        sku = batch["SKU"]
        last = pc.index(sku, sku[-1]).as_py()  # where the batch's last SKU starts
        if held and (last or held[-1]["SKU"][-1] != sku[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _known_days(days: list[int], values: np.ndarray, lookback: int) -> Iterator[tuple[int, list[float]]]:
    """Per day of one SKU, in order: the row of its latest delivery, and the last values known when the day came."""
    latest = {day: row for row, day in enumerate(days)}
    ahead, done, known, seen = sorted(latest), 0, {}, []
    for day, value in zip(days, values.tolist()):
        while done < len(ahead) and ahead[done] <= day:
            yield latest[ahead[done]], [known[d] for d in seen[-lookback:]]
            done += 1
        if day not in known:
            insort(seen, day)
        known[day] = value


def _feature_columns(known: np.ndarray, features: FeatureSpec) -> list[np.ndarray]:
    """The features, in the order of their names, from known values in columns, the latest last; NaN is no value."""
    rows, present = len(known), ~np.isnan(known)
    filled = np.where(present, known, 0.0)
    columns = [known[rows - lag] for lag in features.lags]
    for window in features.windows:
        for lag in features.lags:
            seen = slice(rows - lag - window + 1, rows - lag + 1)
            n = present[seen].sum(axis=0)
            enough = n > 0 if features.mode == PARTIAL else n == window
            columns.append(np.where(enough, filled[seen].sum(axis=0) / np.maximum(n, 1), np.nan))
    return columns


def point_in_time_features(delivered: DataFrame, features: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """SKU, Date, cluster_id, Qty and the features of every delivered day.

    ``delivered`` has SKU, Date, cluster_id, Qty and ``row_no``, the order of
    delivery; a day may be delivered again, late or corrected. Its own values
    are the latest ones. Its features see the rows delivered before the SKU's
    first row of that day or a later one, so later deliveries never change
    them. They count known days, not calendar days. A task holds one SKU's
    deliveries at a time. Rows without a SKU, date or number are left out.
    """
    columns = ["SKU", "Date", "cluster_id", "Qty"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_series(batches):
            days = rows["Date"].cast(pa.int32()).to_pylist()
            values = rows["Qty"].cast(pa.float64()).to_numpy()
            names = rows["SKU"].to_numpy()
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            kept, known = [], []
            for start, end in zip(starts, starts[1:]):
                for row, last in _known_days(days[start:end], values[start:end], features.lookback):
                    kept.append(start + row)
                    known.append([np.nan] * (features.lookback - len(last)) + last)
            built = _feature_columns(np.ascontiguousarray(np.array(known).T), features)
            out = rows.select(columns).take(pa.array(kept)).combine_chunks()
            for name, column in zip(features.names, built):
                out = out.append_column(name, pa.array(column, from_pandas=True))
            yield from out.to_batches()

    rows = delivered.filter("SKU is not null and Date is not null and row_no is not null").select(
        *columns, "row_no").dropDuplicates(["row_no"])
    tasks = max(-(-delivered.count() // ROWS_PER_TASK), delivered.sparkSession.sparkContext.defaultParallelism)
    schema = T.StructType([*rows.select(columns).schema, *[T.StructField(name, T.DoubleType()) for name in features.names]])
    return rows.repartition(tasks, "SKU").sortWithinPartitions("SKU", "row_no").mapInArrow(build, schema)
