"""Storage and batch execution of saved pivot layouts (profiles)."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stallwise.errors import InputError
from stallwise.functions.keys import UNIT_SEPARATOR, row_hash
from stallwise.operators.columns import named, require_columns
from stallwise.operators.dedup import last_per_key, union_all
from stallwise.operators.ordering import with_row_number
from stallwise.operators.pivot import PivotBatch, build_raw_view
from stallwise.operators.pivot_spec import PivotSpec
from stallwise.operators.small import create_local_dataframe
from stallwise.sinks.commits import next_commit_folder
from stallwise.sinks.tables import SnapshotTable

PROFILE_KEY = ("ad_kind", "profile_name")
PATH_SEPARATOR = "\x01"

# Maximum pivots written per Spark job; larger batches make the query plan slow to optimise.
PROFILES_PER_JOB = 25

RESULT_SCHEMA = """
    ad_kind string, profile_name string, depth int, row_path string, col_path string,
    metric string, metric_value double"""
PROBLEM_SCHEMA = "ad_kind string, profile_name string, problem string"

log = logging.getLogger(__name__)


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest save or delete per profile, ignoring requests without a kind or name."""
    required_columns = [*PROFILE_KEY, "event_no", "sent_at", "request", "spec"]
    valid_requests = require_columns(
        requests, required_columns, "pivot_profiles"
    ).filter("request IN ('save', 'delete') AND ad_kind <> '' AND profile_name <> ''")
    return last_per_key(
        valid_requests.select(*required_columns), PROFILE_KEY, ["event_no"]
    )


def get_active_profiles(requests: DataFrame) -> DataFrame:
    """Return the latest saved version of each profile, excluding deleted profiles."""
    saves = get_latest_requests(requests).filter("request = 'save'")
    return saves.selectExpr(*PROFILE_KEY, "spec", "sent_at AS updated_at", "event_no")


class ProfileStore:
    """Persistent profile store. Deletes are kept as tombstones so that replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path)

    def apply(self, requests: DataFrame) -> None:
        """Apply save and delete requests in ``event_no`` order."""
        latest = get_latest_requests(requests)
        self._table.replace_periods(
            get_latest_requests(self._table.read(like=latest).union(latest))
        )

    def newest_first(self) -> DataFrame:
        """Return active profiles with a ``list_position`` that ranks the latest update first."""
        sort_order = [F.desc("updated_at"), F.desc("event_no")]
        ranked = with_row_number(
            get_active_profiles(self._table.read()), sort_order, "place"
        )
        return ranked.selectExpr(
            *PROFILE_KEY, "spec", "updated_at", "int(place) AS list_position"
        )

    def get(self, ad_kind: str, profile_name: str) -> PivotSpec:
        """Return a profile's spec, or raise ``InputError`` if the profile does not exist."""
        profile = (
            get_active_profiles(self._table.read())
            .filter(_matches_profile(ad_kind, profile_name))
            .first()
        )
        if profile is None:
            raise InputError(f"there is no profile {profile_name!r} for {ad_kind!r}")
        return PivotSpec.from_json(profile.spec)


@dataclass(frozen=True)
class ProfileRun:
    """The stored results of a batch run, and the failed profiles with their error messages."""

    stored: DataFrame
    problems: DataFrame
    folder: str

    def documents_of(self, ad_kind: str, profile_name: str) -> DataFrame:
        """Read the documents written by a raw profile."""
        return self.stored.sparkSession.read.parquet(
            _raw_output_path(self.folder, ad_kind, profile_name)
        )

    def results(self) -> DataFrame:
        """Return the pivot cells of all profiles."""
        return self.stored.drop("profile")

    def result_of(self, ad_kind: str, profile_name: str) -> DataFrame:
        """Return the pivot cells of one profile, reading only its partition."""
        partition_value = _hash_profile_key(F.lit(ad_kind), F.lit(profile_name))
        return self.stored.filter(F.col("profile") == partition_value).drop("profile")


def run_profiles(profiles: DataFrame, ad_stats: DataFrame, target: str) -> ProfileRun:
    """Run each profile on the documents of its ad kind and write results partitioned by profile.

    Pivots of the same ad kind share a single scan. Raw profiles write unaggregated documents
    instead.
    """
    spark, failures = ad_stats.sparkSession, []
    folder = next_commit_folder(spark, target)

    def run_for_ad_kind(
        ad_kind: str, kind_profiles: Iterable[Row]
    ) -> Iterator[DataFrame]:
        documents = ad_stats.filter(F.col("ad_kind") == ad_kind)
        batch, pivots = PivotBatch(documents), []
        for profile in kind_profiles:
            try:
                spec = PivotSpec.from_json(profile.spec)
                if spec.raw:
                    raw_path = _raw_output_path(folder, ad_kind, profile.profile_name)
                    build_raw_view(documents, spec).write.parquet(raw_path)
                elif spec.metrics:
                    batch.add(spec)
                    pivots.append((profile, spec))
                else:
                    raise InputError("the layout has no values")
            except (InputError, AnalysisException) as error:
                log.warning(
                    "profile %r of %r: %s", profile.profile_name, ad_kind, error
                )
                failures.append((ad_kind, profile.profile_name, str(error)))
        for pivot, cells in zip(pivots, batch.cells(), strict=True):
            yield _unpivot_metrics(*pivot, cells)

    def iter_results() -> Iterator[DataFrame]:
        yield create_local_dataframe(spark, [], RESULT_SCHEMA)
        sorted_profiles = profiles.orderBy("ad_kind").toLocalIterator()
        for group in groupby(sorted_profiles, lambda profile: profile.ad_kind):
            yield from run_for_ad_kind(*group)

    results, job_ids = iter_results(), count(1)
    while chunk := list(islice(results, PROFILES_PER_JOB)):
        output_df = union_all(chunk).withColumn(
            "profile", _hash_profile_key(*PROFILE_KEY)
        )
        output_df.write.partitionBy("profile").parquet(
            f"{folder}/cells/job={next(job_ids)}"
        )
    stored = spark.read.schema(f"{RESULT_SCHEMA}, profile string").parquet(
        f"{folder}/cells"
    )
    return ProfileRun(
        stored.drop("job"),
        create_local_dataframe(spark, failures, PROBLEM_SCHEMA),
        folder,
    )


def _unpivot_metrics(profile: Row, spec: PivotSpec, cells: DataFrame) -> DataFrame:
    """Unpivot to one row per metric and concatenate labels so that all profiles share a schema."""
    metric_structs = [
        F.struct(
            *named(metric=F.lit(metric.label), metric_value=F.expr(f"double({column})"))
        )
        for metric, column in zip(spec.metrics, spec.metric_columns, strict=True)
    ]
    labels = F.slice(F.array(*spec.row_columns).cast("array<string>"), 1, "depth")
    return cells.select(
        *named(
            ad_kind=F.lit(profile.ad_kind), profile_name=F.lit(profile.profile_name)
        ),
        "depth",
        F.array_join(labels, PATH_SEPARATOR).alias("row_path"),
        F.concat_ws(PATH_SEPARATOR, *spec.col_columns).alias("col_path"),
        F.inline(F.array(*metric_structs)),
    )


def _hash_profile_key(ad_kind: Column | str, profile_name: Column | str) -> Column:
    """Hash the key for use in paths, as names may differ only in case or have unsafe characters."""
    return row_hash([ad_kind, profile_name], UNIT_SEPARATOR)


def _raw_output_path(folder: str, ad_kind: str, profile_name: str) -> str:
    key_hash = hashlib.md5(
        f"{ad_kind}{UNIT_SEPARATOR}{profile_name}".encode(), usedforsecurity=False
    )
    return f"{folder}/documents/{key_hash.hexdigest()}"


def _matches_profile(ad_kind: str, profile_name: str) -> Column:
    return (F.col("ad_kind") == ad_kind) & (F.col("profile_name") == profile_name)
