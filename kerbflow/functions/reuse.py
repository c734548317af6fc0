"""Memoization for large column expressions, which take hundreds of JVM calls to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function in an LRU cache keyed by its arguments and the active SparkContext."""
    cached_build = lru_cache(maxsize=256)(lambda _sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
