"""One full refresh of the warehouse as a set of lazy DataFrames.

:class:`Warehouse` wires the operators into the layers raw -> staging and
quarantine -> six dimensions and the fact -> marts -> checks.  Each layer is
built once per instance and shared, so every consumer of, say, the customer
dimension sees the same plan (and the same keys).  Nothing runs until a layer
is read or written; :mod:`lendstar.plans.bootstrap` writes the layers to
storage and reads them back so later stages start from files, not lineage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendstar.functions.parse import clean_id
from lendstar.operators import checks, dimensions, keys, marts, star, validation
from lendstar.operators.skew import hot_keys, join_unique_dimension
from lendstar.schema import CUSTOMER_ATTRIBUTES
from lendstar.sources.feed import spread
from lendstar.sources.tables import materialize


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one run, fixed once so every layer agrees."""

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=_utc_now)
    created_by: str = "lendstar"


MART_VIEWS = {
    "vw_credit_application_360": "application_360",
    "vw_credit_kpis_daily": "daily_kpis",
    "vw_credit_risk_analysis": "risk_band_performance",
    "vw_fraud_monitoring": "fraud_monitoring",
    "vw_model_training_dataset": "model_training_dataset",
}


class _LazyDimensions:
    """The six dimensions, each built on first use.  The customer and the two
    profile snapshots, whose keys cost a shuffle, are written once when the
    warehouse materialises layers, so every consumer reads the same rows and
    keys; calendar, states and channels are cheap plans over staging."""

    def __init__(self, wh: "Warehouse"):
        self._wh = wh

    def _done(self, df: DataFrame, name: str) -> DataFrame:
        """Write a dimension whose keys cost a shuffle to assign, once."""
        return materialize(df, name) if self._wh.checkpoint else df

    @cached_property
    def calendar(self) -> DataFrame:
        return dimensions.calendar_dimension(self._wh._staging_once())

    @cached_property
    def customer(self) -> DataFrame:
        # Cut points for the customer keys come from a one-column scan of the
        # feed rather than from the validated rows.
        raw = self._wh.raw
        cuts = keys.range_cuts(
            raw.select(clean_id("customer_id").alias("customer_id")),
            min(keys.default_buckets(raw), 1024),
        )
        return self._done(dimensions.customer_dimension(self._wh.staging, cuts), "dim-customer")

    @cached_property
    def location(self) -> DataFrame:
        return dimensions.location_dimension(self._wh._staging_once())

    @cached_property
    def channel(self) -> DataFrame:
        return dimensions.channel_dimension(self._wh._staging_once())

    @cached_property
    def credit_profile(self) -> DataFrame:
        return self._done(dimensions.credit_profile_dimension(self._wh.staging), "dim-credit-profile")

    @cached_property
    def digital_risk(self) -> DataFrame:
        return self._done(dimensions.digital_risk_dimension(self._wh.staging), "dim-digital-risk")


class Warehouse:
    """The layers of one full refresh of an application feed.

    With ``checkpoint`` the validated rows are parsed once and written as a
    Parquet table under the session's checkpoint folder; staging, quarantine and
    every dimension then start from those files instead of re-parsing the feed
    in each branch of a plan, read only the columns they use, and a lost
    executor costs only the work after the write.
    """

    def __init__(self, raw: DataFrame, run: RunContext | None = None, checkpoint: bool = True):
        self.raw = raw
        self.run = run or RunContext()
        self.checkpoint = checkpoint

    # Layers in build order; replacing one invalidates everything built after it.
    _LAYERS = (
        "typed",
        "validated",
        "lines",
        "staging",
        "rejected",
        "hot_customers",
        "dims",
        "resolved",
        "fact",
        "application_360",
        "latest_view",
        "daily_kpis",
        "monthly_kpis",
        "risk_band_performance",
        "fraud_monitoring",
        "model_training_dataset",
        "orphan_key_counts",
    )

    def use_layers(self, **layers) -> "Warehouse":
        """Use stored tables for some layers (staging, rejected, dims, fact).

        Layers built from a replaced one are rebuilt on next use.  With a stored
        fact the application view is the fact joined to the stored dimensions.
        """
        first = min(self._LAYERS.index(name) for name in layers)
        for name in self._LAYERS[first:]:
            self.__dict__.pop(name, None)
        self.__dict__.update(layers)
        if "fact" in layers:
            view = marts.application_360(star.star_join(self.fact, self.dims))
            # Stored, as every mart and check of the run reads it.
            self.__dict__["application_360"] = materialize(view, "application-360") if self.checkpoint else view
        return self

    # ------------------------------------------------------------ staging
    @cached_property
    def typed(self) -> DataFrame:
        return validation.typed_applications(spread(self.raw))

    @cached_property
    def validated(self) -> DataFrame:
        return validation.evaluate_rules(spread(self.raw))

    @cached_property
    def staging_plan(self) -> DataFrame:
        """Staging as a plan over the feed (nothing written)."""
        return validation.accept_valid(self.validated, self.run.started_at)

    @cached_property
    def staging(self) -> DataFrame:
        """Staging written once as a Parquet table when several branches read it.

        Only the typed columns are written: the raw-line struct that the
        quarantine needs is pruned from this plan.
        """
        if "lines" in self.__dict__:
            return validation.staged_lines(self.lines)
        return materialize(self.staging_plan, "staging") if self.checkpoint else self.staging_plan

    @cached_property
    def lines(self) -> DataFrame:
        """Staging and the quarantine as one stored table, for consumers of both."""
        return materialize(validation.split_lines(self.validated, self.run.started_at), "lines", ["layer"])

    def _shared(self) -> None:
        """Before building a plan with many branches, write staging once."""
        self.staging

    def _staging_once(self) -> DataFrame:
        """Staging for a consumer that reads it once: the stored table if it was
        already written in this run, else the plan itself."""
        return self.__dict__.get("staging", self.staging_plan)

    @cached_property
    def rejected(self) -> DataFrame:
        if self.checkpoint:
            return validation.rejected_lines(self.lines)
        return validation.quarantine(self.validated, self.run.started_at)

    # ------------------------------------------------------------ star
    @cached_property
    def hot_customers(self) -> list:
        """Customers with so many applications that joins treat them apart."""
        return hot_keys(self.staging, "customer_id")

    @cached_property
    def dims(self) -> star.Dimensions:
        return _LazyDimensions(self)

    @cached_property
    def resolved(self) -> DataFrame:
        resolved = star.resolve_keys(self.staging, self.dims, self.hot_customers)
        return materialize(resolved, "resolved") if self.checkpoint else resolved

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_of(self.resolved)

    # ------------------------------------------------------------ marts
    @cached_property
    def application_360(self) -> DataFrame:
        return marts.application_360(star.view_of(self.resolved))

    @property
    def row_view(self) -> DataFrame:
        """Staged rows with state, channel and calendar attributes: what every
        mart that reads no customer attribute needs, without a join."""
        return star.row_view(self._staging_once())

    @cached_property
    def latest_view(self) -> DataFrame:
        """The application view without surrogate keys: staged rows with the
        customer's latest attributes and the derived fields (one join)."""
        latest = self.dims.customer.select(
            "customer_id", *[F.col(a).alias(f"customer_{a}") for a in CUSTOMER_ATTRIBUTES]
        )
        # The customer dimension has written staging by now; read it from there.
        joined = join_unique_dimension(
            self.row_view.drop(*CUSTOMER_ATTRIBUTES), latest, "customer_id", hot=self.hot_customers
        )
        return marts.with_derived_fields(
            joined.withColumns({a: F.col(f"customer_{a}") for a in CUSTOMER_ATTRIBUTES})
        )

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return marts.daily_kpis(self.row_view)

    @cached_property
    def monthly_kpis(self) -> DataFrame:
        return marts.monthly_kpis(self.row_view)

    @cached_property
    def risk_band_performance(self) -> DataFrame:
        return marts.risk_band_performance(self.row_view)

    @cached_property
    def fraud_monitoring(self) -> DataFrame:
        return marts.fraud_monitoring(self.row_view)

    @cached_property
    def model_training_dataset(self) -> DataFrame:
        """Built on the application view where that exists, so that a fault in the fact
        shows here too; alone, from the same rows by a single join."""
        built = {"application_360", "resolved", "fact"} & set(self.__dict__)
        return marts.model_training_dataset(self.application_360 if built else self.latest_view)

    def segment_kpis(self, by: list[str]) -> DataFrame:
        """Segment measures; reads the customer dimension only when grouping by
        a customer attribute."""
        source = self.latest_view if set(by) & set(CUSTOMER_ATTRIBUTES) else self.row_view
        return marts.segment_kpis(source, by)

    def publish_marts(self) -> list[str]:
        """Expose the five marts as temporary views for SQL users."""
        self._shared()
        for view, attr in MART_VIEWS.items():
            getattr(self, attr).createOrReplaceTempView(view)
        return list(MART_VIEWS)

    # ------------------------------------------------------------ checks
    @cached_property
    def orphan_key_counts(self) -> DataFrame:
        return star.orphan_key_counts(self.fact, self.dims)

    def duplicate_key_report(self) -> DataFrame:
        self._shared()
        layers = [
            (self.staging, "staging"),
            (self.fact, "fact"),
            (self.application_360, "application_360"),
            (self.model_training_dataset, "model_training_dataset"),
        ]
        out = None
        for df, name in layers:
            part = checks.duplicate_keys(df, name)
            out = part if out is None else out.unionByName(part)
        return out

    def null_count_report(self) -> DataFrame:
        self._shared()
        return checks.null_counts(self.staging, "staging", checks.STAGING_NULL_COLUMNS).unionByName(
            checks.null_counts(self.application_360, "application_360", checks.VIEW_NULL_COLUMNS)
        )

    def rule_violation_recheck(self) -> DataFrame:
        self._shared()
        return checks.violation_counts(
            self.staging, "staging", checks.staging_violation_conditions()
        ).unionByName(checks.violation_counts(self.fact, "fact", checks.fact_violation_conditions()))

    def staging_reconciliation(self) -> DataFrame:
        self.rejected
        return checks.staging_reconciliation(self.raw, self.staging, self.rejected)

    def staging_gate(self) -> DataFrame:
        self.rejected
        return checks.staging_gate(self.raw, self.staging, self.rejected)

    def trusted_reconciliation(self) -> DataFrame:
        self._shared()
        return checks.trusted_reconciliation(self.staging, self.fact, self.dims)

    def trusted_gate(self) -> DataFrame:
        self._shared()
        return checks.trusted_gate(self.staging, self.fact, self.orphan_key_counts)

    def grain_check(self) -> DataFrame:
        self.application_360
        return checks.grain_check(self.fact, self.application_360, self.model_training_dataset)

    def layer_row_counts(self) -> DataFrame:
        self._shared()
        return checks.layer_row_counts(
            self.fact,
            self.application_360,
            self.daily_kpis,
            self.risk_band_performance,
            self.fraud_monitoring,
            self.model_training_dataset,
        )

    def analytics_gate(self) -> DataFrame:
        """Gate 3: one verdict per analytics check, observed as decimal(22,2).

        Publish the marts before; those that are not count as missing views.
        """
        self.application_360  # first, as the training view is built on it
        spark = self.raw.sparkSession
        missing_views = sum(1 for v in MART_VIEWS if not spark.catalog.tableExists(v))
        leakage = checks.leakage_column_count(self.model_training_dataset)

        def prefixed(df: DataFrame, prefix: str) -> DataFrame:
            return df.select(*[F.col(c).cast("decimal(22,2)").alias(f"{prefix}.{c}") for c in df.columns])

        nulls = checks.null_counts(self.application_360, "application_360", checks.VIEW_NULL_COLUMNS)
        null_wide = nulls.groupBy().pivot("column_name", list(checks.VIEW_NULL_COLUMNS)).agg(F.first("null_rows"))
        grain = self.grain_check()
        grain_wide = grain.agg(
            *[
                F.sum(F.when(F.col("layer") == layer, F.col("child_rows") - F.col("parent_rows"))).alias(
                    f"grain.{layer}.rows"
                )
                for layer in ("application_360", "model_training_dataset")
            ],
            *[
                F.sum(F.when(F.col("layer") == layer, F.col("child_rows") - F.col("distinct_ids"))).alias(
                    f"grain.{layer}.duplicates"
                )
                for layer in ("application_360", "model_training_dataset")
            ],
        )
        rec = checks.daily_kpi_reconciliation(self.daily_kpis, self.application_360)
        rec_cols = [
            (F.col(f"analytics_{x}") - F.col(f"direct_{x}")).alias(f"daily_kpi_reconciliation.{x}")
            for x in (
                "total_applications",
                "approved_applications",
                "rejected_applications",
                "defaulted_approved",
                "confirmed_fraud",
            )
        ] + [
            F.col(c).alias(f"daily_kpi_reconciliation.{c}")
            for c in ("requested_amount_difference", "approved_amount_difference", "default_exposure_difference")
        ]
        pieces = [
            prefixed(null_wide, "null_count_report"),
            prefixed(checks.derived_field_check(self.application_360), "derived_field_check"),
            prefixed(checks.daily_kpi_sanity(self.daily_kpis), "daily_kpi_sanity"),
            prefixed(
                checks.risk_band_reconciliation(self.risk_band_performance, self.application_360),
                "risk_band_reconciliation",
            ),
            prefixed(checks.risk_band_sanity(self.risk_band_performance), "risk_band_sanity"),
            prefixed(
                checks.fraud_reconciliation(self.fraud_monitoring, self.application_360),
                "fraud_reconciliation",
            ),
            prefixed(checks.fraud_monitoring_sanity(self.fraud_monitoring), "fraud_monitoring_sanity"),
            prefixed(checks.eligibility_check(self.model_training_dataset), "eligibility_check"),
            grain_wide,
            rec.select(*rec_cols),
            checks.daily_rate_mismatches(self.daily_kpis).agg(
                F.count(F.lit(1)).alias("daily_rate_mismatches.rows")
            ),
            checks.risk_band_domain_check(self.risk_band_performance).select(
                F.size("unexpected_bands").alias("risk_band_domain_check.unexpected_bands")
            ),
            spark.range(1).select(
                F.lit(missing_views).alias("catalog.missing_views"),
                F.lit(leakage).alias("catalog.leakage_columns"),
            ),
        ]
        wide = pieces[0]
        for p in pieces[1:]:
            wide = wide.crossJoin(p)
        names = wide.columns
        pairs = ", ".join(f"'{n}', cast(`{n}` as decimal(22,2))" for n in names)
        long = wide.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, observed)")
        return long.select("check_name", "observed", (F.col("observed") == 0).alias("passed"))
