"""Enumeration under a feature order.

Every feature of a set is renamed to its rank (signs kept), the renamed rules
are enumerated like any others, and each solution code is translated back to
the original numbering. The order used is stored with the run.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from nogood.operators import order as O
from nogood.operators import rules as R
from nogood.operators.joins import join_small
from nogood.plans.enumerate import LEVELS_PER_STEP, FrontierRun, enumerate_sets
from nogood.sources.committed import CommittedTables


@dataclass
class OrderedRun:
    run: FrontierRun
    order: DataFrame  # problem_id, var, rank (as stored)

    def solutions(self) -> DataFrame:
        """Solutions in the original feature numbering."""
        return O.translate_back(self.run.solutions(), self.order)

    def write_solutions(self) -> DataFrame:
        return self.run.tables.write("solutions_original", self.solutions())


def enumerate_in_order(
    spark: SparkSession,
    load: R.RuleLoad,
    order: DataFrame,
    run_dir: str,
    strategy: str = "onepass",
    seed_level: int = 6,
    stop_at: Optional[int] = None,
    levels_per_step: int = LEVELS_PER_STEP,
) -> OrderedRun:
    """Enumerate the sets of ``order`` (``problem_id, var, rank``; one full
    order per set, n <= 62) with features renamed by rank. Called again with
    the same ``run_dir`` it goes on under the order stored there."""
    stored = CommittedTables(spark, f"{run_dir}/order").once("order", lambda: order.select("problem_id", "var", "rank"))
    sets = join_small(R.mask_sets(load), stored.select("problem_id").distinct(), ["problem_id"], "left_semi")
    renamed = O.rename_rules(load.clean, stored)
    masks = R.masks(renamed)
    run = enumerate_sets(
        spark, masks, sets, strategy=strategy, seed_level=seed_level, stop_at=stop_at,
        run_dir=f"{run_dir}/search", levels_per_step=levels_per_step,
    )
    return OrderedRun(run, stored)
