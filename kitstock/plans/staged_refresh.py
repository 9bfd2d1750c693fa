"""Feed refresh that checkpoints each stage as a table, so that a long run can resume after an interruption."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame

from kitstock.folders import OwnedFolder
from kitstock.plans.stages import STAGES, build_stage
from kitstock.rules import Rules
from kitstock.schemas import FEED_INPUTS
from kitstock.sources.inputs import Inputs
from kitstock.sources.store import Store

log = logging.getLogger(__name__)

PERSISTED_STAGES = ("sku_inventory", "channel_feed")
REPORT_TABLE = "stage_report"

_STAGING_PREFIX = "staging"
_RULES_MARKER = "_RULES"


class StagedRefresh:
    """A resumable run of the feed stages. Create one with :meth:`start` or :meth:`resume`.

    The first eight stages are written to a per-run staging folder that is deleted when the run finishes.
    The last two overwrite the output tables. A stage is complete only once the store has committed it,
    so a partially written stage is rebuilt.
    """

    def __init__(
        self, inputs: Inputs, output: Store, folder: OwnedFolder, rules: Rules
    ) -> None:
        self._inputs = {table: inputs[table] for table in FEED_INPUTS}
        self._output = output
        self._folder = folder
        self._staging = Store(output.spark, folder.path)
        self._rules = rules

    @classmethod
    def start(cls, inputs: Inputs, output: Store, rules: Rules) -> StagedRefresh:
        """Start a new run without reusing any state from previous runs."""
        run = cls(inputs, output, output.folder.fresh(_STAGING_PREFIX), rules)
        run._folder.write_note(_RULES_MARKER, rules.to_json())
        log.info("Started run %s", run.run_id)
        return run

    @classmethod
    def resume(cls, inputs: Inputs, output: Store, run_id: str) -> StagedRefresh:
        """Resume an :meth:`unfinished` run using the rules it was started with."""
        if run_id not in cls.unfinished(output):
            raise ValueError(f"No unfinished run {run_id} under {output.folder.path}")
        folder = OwnedFolder(output.spark.sparkContext, (output.folder / run_id).path)
        return cls(
            inputs, output, folder, Rules.from_json(folder.read_note(_RULES_MARKER))
        )

    @staticmethod
    def unfinished(output: Store) -> list[str]:
        """Return the IDs of runs created by :meth:`start` in ``output`` that have not finished."""
        staging_names = [
            name
            for name in output.folder.names()
            if name.startswith(f"{_STAGING_PREFIX}-")
        ]
        return [
            name
            for name in staging_names
            if (output.folder / name / _RULES_MARKER).exists()
        ]

    @property
    def run_id(self) -> str:
        return self._folder.name

    def run_through(self, last_stage: str) -> list[str]:
        """Build and write the pending stages up to and including ``last_stage``, and return their names."""
        stages = list(STAGES)
        pending = [
            stage
            for stage in stages[: stages.index(last_stage) + 1]
            if not self._is_done(stage)
        ]
        for stage in pending:
            df = build_stage(stage, self._table, self._rules)
            self._home(stage).step(self.run_id).replace(stage, df)
        return pending

    def finish(self) -> DataFrame:
        """Write the remaining stages, drop the staging tables and return a report of row counts per stage."""
        self.run_through(PERSISTED_STAGES[-1])
        counts = [
            self._table(stage).selectExpr(
                f"{stage_no} as stage_no",
                f"'{stage}' as stage",
                "count(*) as row_count",
            )
            for stage_no, stage in enumerate(STAGES, start=1)
        ]
        report = self._output.replace(REPORT_TABLE, reduce(DataFrame.union, counts))
        self._folder.remove()
        return report

    def _is_done(self, stage: str) -> bool:
        return self._home(stage).step(self.run_id).is_written(stage)

    def _home(self, stage: str) -> Store:
        return self._output if stage in PERSISTED_STAGES else self._staging

    def _table(self, name: str) -> DataFrame:
        return self._home(name).read(name) if name in STAGES else self._inputs[name]
