"""Lookups against a remote service that can only answer point queries.

For dimensions too large or too live to scan, rows are enriched inside each partition by
concurrent point queries. Results keep the input order of each Arrow batch, a query without
an answer fails the task after ``timeout`` seconds (Spark then retries it), and errors
propagate instead of being swallowed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

Fetch = Callable[[list], dict]


def remote_lookup(df: DataFrame, key_col: str, fetch_many: Callable[[], Fetch],
                  out_schema: str, value_cols: list[str], concurrency: int = 5,
                  chunk: int = 100, timeout: float = 20.0) -> DataFrame:
    """Attach ``value_cols`` looked up by ``key_col``; misses get nulls and ``found`` false.

    ``fetch_many`` is called once per task (e.g. to open a connection pool) and returns a
    function from a list of keys to ``{key: {col: value}}``. ``out_schema`` is the input
    schema plus ``value_cols`` and ``found boolean``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetch_many()
        pool = ThreadPoolExecutor(max_workers=concurrency)
        try:
            for pdf in batches:
                keys = pdf[key_col].tolist()
                parts = [keys[i:i + chunk] for i in range(0, len(keys), chunk)]
                futures = [pool.submit(fetch, [k for k in p if k is not None]) for p in parts]
                found = {}
                for f in futures:
                    found.update(f.result(timeout=timeout))
                for col in value_cols:
                    pdf[col] = [found.get(k, {}).get(col) for k in keys]
                pdf["found"] = [k in found for k in keys]
                yield pdf
        finally:
            pool.shutdown(wait=False, cancel_futures=True)  # a hung query must not hold the task

    return df.mapInPandas(run, out_schema)
