"""Inputs that the jobs of one run share.

A run is one call of a job from outside. While it lasts, ``inputs(spark, base_dir,
cfg)`` returns the same object for the same session, folder and configuration, so
jobs that build on each other (the deal base, the occupied book, the month spine)
reuse one logical plan. Later calls reuse it too unless the tables' files have changed
since, so they always see current data.
"""

from __future__ import annotations

import functools
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from rentbook.config import DEFAULT, Config
from rentbook.session import checkpoint_dir
from rentbook.sources.tables import read_table, written

_RUNS: dict = {}
_CHECKED: set = set()
_LOCK = Lock()
_open_calls = 0


@contextmanager
def _call():
    """One look at the tables' files holds until the outermost call returns."""
    global _open_calls
    with _LOCK:
        _open_calls += 1
    try:
        yield
    finally:
        with _LOCK:
            _open_calls -= 1
            if not _open_calls:
                _CHECKED.clear()


class Inputs:
    def __init__(self, spark: SparkSession, base_dir: str, cfg: Config):
        self.spark = spark
        self.base_dir = base_dir
        self.cfg = cfg
        self._memo: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self.memo(f"table:{name}", lambda: read_table(self.spark, self.base_dir, name))

    def memo(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def small(self, key: str, build: Callable[[], DataFrame], bound_by: str | None = None) -> DataFrame:
        """A dimension broadcast only when its row count is under the configured
        bound (checked once per run, against the source table ``bound_by`` when
        the dimension cannot have more rows than it); larger ones are left to a
        shuffle join."""
        from rentbook.operators.joins import broadcast_checked
        src = self.table(bound_by) if bound_by else None
        return self.memo(f"small:{key}", lambda: broadcast_checked(build(), self.cfg.broadcast_max_rows, src))


def _job_slots(spark: SparkSession, wanted: int) -> int:
    """Concurrent jobs for a build: ``wanted``, fewer on a small driver heap
    (each job may build broadcast tables in the driver), one per GiB."""
    mem = (spark.conf.get("spark.driver.memory", None) or "1g").strip().lower()
    scale = {"k": 1 / (1 << 20), "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    try:
        gib = float(mem[:-1]) * scale[mem[-1]] if mem[-1] in scale else float(mem) / (1 << 30)
    except ValueError:
        gib = 1.0
    return max(1, min(wanted, int(gib)))


#: With this setting Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Build:
    """Figures that the jobs of one large build share. Each is written once and read from there
    by all jobs planned later, so that plans stay small and no work is repeated.

    ``configs`` are those that the jobs run with. Afterwards the files are removed, and jobs
    are planned from the input tables again; only what was published stays.

    Shuffle files go as each job ends, so a build needs disk for the jobs that run, not for
    all that have run."""

    def __init__(self, spark: SparkSession, base_dir: str, configs: list[Config | None]):
        self.spark = spark
        self.runs = [inputs(spark, base_dir, c) for c in configs]
        self.workers = _job_slots(spark, self.runs[0].cfg.parallel_jobs)
        self.folder = os.path.join(checkpoint_dir(spark), f"build-{uuid.uuid4().hex}")

    def __enter__(self) -> Build:
        self.plans = [r._memo for r in self.runs]
        for r in self.runs:
            r._memo = {k: v for k, v in r._memo.items() if k.startswith("table:")}
        self.cleanup = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def store(self, *jobs: Callable[[], DataFrame]) -> list[DataFrame]:
        """The results of ``jobs``, which run side by side on ``workers`` threads."""
        with ThreadPoolExecutor(self.workers) as pool:
            return list(pool.map(self._stored, jobs))

    def store_all(self, jobs: dict[str, Callable[..., DataFrame]], *args) -> dict[str, DataFrame]:
        """The same by name; every job is called with ``args``."""
        return dict(zip(jobs, self.store(*[functools.partial(job, *args) for job in jobs.values()])))

    def publish(self, result: DataFrame) -> DataFrame:
        """``result`` in a folder of its own, which stays after the build."""
        return written(result, os.path.join(checkpoint_dir(self.spark), f"metrics-{uuid.uuid4().hex}"))

    def _stored(self, job: Callable[[], DataFrame]) -> DataFrame:
        planned = job()
        kept = written(planned, os.path.join(self.folder, uuid.uuid4().hex))
        for r in self.runs:
            r._memo.update({k: kept for k, v in list(r._memo.items()) if v is planned})
        return kept

    def __exit__(self, *exc) -> None:
        for r, plans in zip(self.runs, self.plans):
            r._memo = plans
        if self.cleanup is None:
            self.spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            self.spark.conf.set(SHUFFLE_CLEANUP, self.cleanup)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def one_run(fn):
    """Lets all jobs that ``fn`` calls share their plans."""
    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        with _call():
            return fn(*args, **kwargs)
    return wrapper


def memoized(fn):
    """Builds a job's lazy DataFrame once per run, however many jobs build on it."""
    @functools.wraps(fn)
    def wrapper(spark, base_dir, cfg=None):
        with _call():
            inp = inputs(spark, base_dir, cfg)
            return inp.memo(f"job:{fn.__module__}.{fn.__name__}", lambda: fn(spark, base_dir, cfg))
    return wrapper


def input_files(spark: SparkSession, base_dir: str) -> frozenset:
    """Path, size and time of change of every file under ``base_dir``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(base_dir)
    found, files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), set()
    while found.hasNext():
        f = found.next()
        files.add((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return frozenset(files)


def forget_plans() -> None:
    """Drops the plans and results kept from earlier calls, so that the next call of a job
    works from the tables alone."""
    _RUNS.clear()


def inputs(spark: SparkSession, base_dir: str, cfg: Config | None = None) -> Inputs:
    cfg = cfg or DEFAULT
    key = (base_dir, cfg)
    hit = _RUNS.get(key)
    if hit is None or hit.spark is not spark or key not in _CHECKED:
        files = input_files(spark, base_dir)
        if hit is None or hit.spark is not spark or hit.files != files:
            hit = _RUNS[key] = Inputs(spark, base_dir, cfg)
            hit.files = files
        if _open_calls:
            _CHECKED.add(key)
    return hit
