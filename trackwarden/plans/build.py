"""Build the warehouse layer by layer and run its data quality checks."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from trackwarden.checks.evidence import FailureStore
from trackwarden.checks.spec import Check, catalog_checks
from trackwarden.checks.suite import CheckSuite
from trackwarden.config import RUN_METADATA_COLUMNS, Run
from trackwarden.functions.sql import is_in
from trackwarden.models import dimensions, enrichment, facts
from trackwarden.models.artists import artist_careers
from trackwarden.models.dedup import deduplicate
from trackwarden.models.publishing import Recipes, publish_marts
from trackwarden.models.staging import STAGED_VIEW, register_staged_view, stage
from trackwarden.monitoring.check_log import quality_gate
from trackwarden.monitoring.recording import log_check_results
from trackwarden.monitoring.summary import metric_summary
from trackwarden.operators.frames import run_concurrently, union_all
from trackwarden.plans.layers import (
    ENRICHED_VIEW,
    LAYERS,
    SUMMARY_TABLE,
    model_names,
    model_states,
    read_model,
)
from trackwarden.reloads.baseline import follow_catalog, has_reloads
from trackwarden.sources.deliveries import RAW_TABLE
from trackwarden.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

RESULTS_TABLE = "check_results"
GATE_TABLE = "quality_gate"


class Build:
    """Orchestrates a warehouse build for one run. Each layer reads the stored tables of the previous layer.

    With `resume`, tables completed by a previous attempt with the same run id are skipped, up to the first
    incomplete step. Everything after that step is rebuilt.
    """

    def __init__(self, warehouse: Warehouse, run: Run, resume: bool = False):
        self._warehouse = warehouse
        self._run = run
        self._resuming = resume

    def step(self, tables: Collection[str], write: Callable[[], object]) -> None:
        """Call `write` to overwrite `tables` under the run id, unless a resumed run has already completed this step."""
        if self._unfinished(tables):
            write()

    def lookups(self, lookups: Mapping[str, DataFrame]) -> None:
        """Overwrite the lookup tables."""
        self._each(
            lookups,
            lambda name: self._warehouse.replace(name, lookups[name], self._run.run_id),
        )

    def layers(self, layer_names: Collection[str] = tuple(LAYERS)) -> None:
        """Build the given layers in dependency order. Building the marts also reapplies previous reloads."""
        if unknown := set(layer_names) - set(LAYERS):
            raise ValueError(
                f"unknown layers {sorted(unknown)}; choose from {list(LAYERS)}"
            )
        if "staging" in layer_names:
            register_staged_view(self._read(RAW_TABLE), self._run)
        if "intermediate" in layer_names:
            self.intermediate()
        if "marts" in layer_names:
            self.star()
            self.summary()
            if has_reloads(self._warehouse):
                follow_catalog(self._warehouse)

    def intermediate(self) -> None:
        """Materialize the deduplicated tracks once, so that all downstream tables see the same row for each track."""
        self._store({"dedup_tracks": lambda: deduplicate(stage(self._read(RAW_TABLE)))})
        tracks_df = self._read("dedup_tracks")
        self._store(
            {
                "parse_artists": lambda: artist_careers(tracks_df),
                "genre_standings": lambda: enrichment.genre_standings(tracks_df),
                "stream_steps": lambda: enrichment.stream_steps(tracks_df),
            }
        )

    def star(self) -> None:
        """Publish the star schema, with dimensions before the facts that reference them."""
        tracks_df = self._read(ENRICHED_VIEW)
        self.publish(
            {
                "dim_artists": lambda: dimensions.build_artist_dimension(
                    self._read("parse_artists")
                ),
                "dim_genres": lambda: dimensions.build_genre_dimension(tracks_df),
                "dim_labels": lambda: dimensions.build_label_dimension(tracks_df),
                "dim_countries": lambda: dimensions.build_country_dimension(
                    tracks_df, self._read("valid_countries")
                ),
                "dim_date": lambda: dimensions.build_date_dimension(
                    self._warehouse.spark, self._run.run_at
                ),
                "fct_tracks": lambda: facts.build_clustered_track_fact(tracks_df),
                "fct_streaming_metrics": lambda: facts.build_segment_fact(tracks_df),
            }
        )

    def summary(self) -> None:
        """Compute quality metrics on the stored track fact table and overwrite the metric summary."""
        input_tables = ("fct_tracks", "dim_genres", "dim_countries")
        input_states = model_states(self._warehouse, input_tables)
        self.publish(
            {
                SUMMARY_TABLE: lambda: metric_summary(
                    *map(self._read, input_tables), self._run.run_at
                )
            },
            input_states,
        )

    def suite(self, checks: Sequence[Check]) -> CheckSuite:
        """Build a suite that binds the checks to the current state of the models they reference."""
        referenced_models = {check.model for check in checks} | {
            check.parent for check in checks
        }
        tables = {
            name: self._read(name)
            for name in model_names(self._warehouse)
            if name in referenced_models
        }
        if STAGED_VIEW in tables:
            tables[STAGED_VIEW] = self._run.stamp(tables[STAGED_VIEW])
        return CheckSuite(checks, tables, self._run.run_at)

    def check(
        self,
        checks: Sequence[Check] | None = None,
        models: Collection[str] | None = None,
    ) -> DataFrame:
        """Run the given checks (all by default) and return the latest stored result of each.

        Failed records are stored and results are logged. If `models` is given, only checks on those models run,
        and the rest keep their previous results. The `quality_gate` table records the passed, warned and failed
        counts across both sets of checks, along with the resulting gate status.
        """
        checks = catalog_checks() if checks is None else checks
        selected_checks = [
            check for check in checks if models is None or check.model in models
        ]
        skipped_checks = [
            check
            for check in checks
            if models is not None and check.model not in models
        ]

        def run_and_record() -> None:
            input_states = model_states(
                self._warehouse, {check.model for check in selected_checks}
            )
            results_df = FailureStore(self._warehouse).run(self.suite(selected_checks))
            log_check_results(self._warehouse, results_df, self._run, input_states)
            if skipped_checks and self._warehouse.exists(RESULTS_TABLE):
                previous_df = self._read(RESULTS_TABLE).filter(
                    is_in("check_name", [check.name for check in skipped_checks])
                )
                results_df = union_all(
                    [results_df, previous_df.drop(*RUN_METADATA_COLUMNS)]
                )
                input_states = self._warehouse.basis(RESULTS_TABLE) | input_states
            self._publish_results(results_df, input_states)

        self.step([GATE_TABLE, RESULTS_TABLE], run_and_record)
        return self._read(RESULTS_TABLE)

    def checked_layers(self, layer_names: Collection[str] = tuple(LAYERS)) -> DataFrame:
        """Build the given layers, rerun all checks and return the stored results.

        Checks on the raw and staged tracks do not depend on the build, so they run concurrently on idle cores. Their
        failed records are overwritten even if the build fails. Results and gate are published after all checks finish.
        """
        checks = catalog_checks()
        store = FailureStore(self._warehouse)
        source_checks = [
            check for check in checks if check.model in (RAW_TABLE, STAGED_VIEW)
        ]
        post_build_checks = [check for check in checks if check not in source_checks]
        input_states = model_states(
            self._warehouse, {check.model for check in source_checks}
        )
        jobs = [
            partial(self.layers, layer_names),
            partial(store.run, self.suite(source_checks)),
        ]
        _, source_results_df = run_concurrently(self._warehouse.spark, jobs)
        input_states |= model_states(
            self._warehouse, {check.model for check in post_build_checks}
        )
        results_df = union_all(
            [source_results_df, store.run(self.suite(post_build_checks))]
        )
        log_check_results(self._warehouse, results_df, self._run, input_states)
        self._publish_results(results_df, input_states)
        return self._read(RESULTS_TABLE)

    def publish(
        self, marts: Recipes, input_states: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite mutually independent tables in the given order, adding run metadata."""
        publish_marts(
            self._warehouse,
            {name: marts[name] for name in self._unfinished(marts)},
            self._run,
            input_states,
        )

    def _publish_results(
        self, results_df: DataFrame, input_states: Mapping[str, str]
    ) -> None:
        self._resuming = False
        self.publish(
            {
                GATE_TABLE: lambda: quality_gate(results_df),
                RESULTS_TABLE: lambda: results_df,
            },
            input_states,
        )

    def _store(self, models: Recipes) -> None:
        self._each(
            models,
            lambda name: self._warehouse.replace(
                name, models[name](), self._run.run_id
            ),
        )

    def _read(self, name: str) -> DataFrame:
        return read_model(self._warehouse, name)

    def _each(self, tables: Collection[str], write: Callable[[str], object]) -> None:
        run_concurrently(
            self._warehouse.spark,
            [partial(write, name) for name in self._unfinished(tables)],
        )

    def _unfinished(self, tables: Collection[str]) -> list[str]:
        finished = [
            name
            for name in tables
            if self._resuming and self._warehouse.is_current(name, self._run.run_id)
        ]
        if finished:
            logger.info(
                "run %s has already written %s", self._run.run_id, ", ".join(finished)
            )
        self._resuming &= len(finished) == len(tables)
        return [name for name in tables if name not in finished]


def gate_passed(warehouse: Warehouse) -> bool:
    """Return whether the warehouse passes the quality gate, based on the latest results of all checks."""
    return warehouse.read(GATE_TABLE).first().gate == "passed"
