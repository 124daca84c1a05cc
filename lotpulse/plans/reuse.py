"""Caching and checkpointing helpers for DataFrames that are used more than once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from lotpulse.session import ensure_shared_dir

CacheScope = Callable[[DataFrame], DataFrame]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that they survive executor loss."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cache_scope() -> Iterator[CacheScope]:
    """Yield a function that caches DataFrames until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows))
