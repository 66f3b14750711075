"""Company IDs that remain stable across source refreshes.

A cluster is labelled by its smallest domain, so the label changes whenever that domain is added or removed. Downstream
consumers need stable IDs, so each run persists a domain-to-ID mapping from which the next run's clusters inherit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from firmweave.operators.frames import most_frequent_value
from firmweave.operators.skew import look_up
from firmweave.plans.clusters import cluster_domains, select_domain_phones
from firmweave.plans.updates import get_updated_records
from firmweave.sources.batch_tables import AppendTable
from firmweave.sources.feeds import read_feeds, stack_messages
from firmweave.sources.tables import SourceTables
from firmweave.workspace import new_temp_path, stage


class IdRegistry:
    """Manages the ``register`` and ``retired`` tables in a directory, with one batch per run, numbered from 1."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.ids = AppendTable(
            spark, f"{base_dir}/register", "domain string, company_id string"
        )
        self.retired = AppendTable(
            spark, f"{base_dir}/retired", "retired_id string, redirect_id string"
        )

    def open(self, clusters: DataFrame) -> None:
        """Initialise the registry with run 1, assigning a new ID to every ``cluster``."""
        self.ids.append(
            1, clusters.selectExpr("domain", "'1:' || cluster AS company_id")
        )

    def refresh(self, run_id: int, clusters: DataFrame) -> DataFrame:
        """Assign IDs to a subsequent run's clusters. Only the previous run is read, so reruns are idempotent.

        An old ID's successor is the cluster containing the most of its domains. A cluster that succeeds several IDs
        keeps the one that contributed the most domains; the rest are retired and redirected to it. Ties go to the
        lexicographically smallest value.

        Returns:
            One row per ``domain`` in either run, with its ``old_id``, ``company_id``, ``redirect_id`` (the ID of the
            old ID's successor) and ``status``: 'added', 'removed', 'kept' or 'moved'.
        """
        previous_ids = self.ids.read_batches([run_id - 1]).withColumnRenamed(
            "company_id", "old_id"
        )
        domains = stage(
            previous_ids.join(clusters.select("domain", "cluster"), "domain", "full"),
            "domains",
        )
        overlaps = domains.dropna().groupBy("old_id", "cluster").count()
        successors = stage(
            overlaps.groupBy("old_id").agg(
                most_frequent_value("cluster", "count").alias("heir")
            ),
            "heirs",
        )
        successors = successors.select("old_id", "heir.*")
        inherited_ids = successors.groupBy("cluster").agg(
            most_frequent_value("old_id", "count")["old_id"].alias("inherited_id")
        )
        redirects = look_up(successors, inherited_ids, ["cluster"]).selectExpr(
            "old_id", "inherited_id AS redirect_id"
        )

        assigned_ids = look_up(domains, inherited_ids, ["cluster"]).selectExpr(
            "domain",
            "old_id",
            f"coalesce(inherited_id, '{run_id}:' || cluster) AS company_id",
        )
        id_mapping = stage(
            look_up(assigned_ids, stage(redirects, "redirects"), ["old_id"]), "moves"
        )
        retired_ids = id_mapping.where(
            "old_id IS NOT NULL AND NOT old_id <=> redirect_id"
        )
        self.retired.append(
            run_id,
            retired_ids.selectExpr("old_id AS retired_id", "redirect_id").distinct(),
        )
        self.ids.append(run_id, id_mapping.select("domain", "company_id").dropna())
        status = (
            when(isnull("old_id"), "added")
            .when(isnull("company_id"), "removed")
            .when(col("old_id") == col("company_id"), "kept")
            .otherwise("moved")
        )
        return id_mapping.select(
            "domain", "old_id", "company_id", "redirect_id", status.alias("status")
        )


def stable_company_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feeds to the stored sources and carry company IDs over to the updated clusters.

    If ``output_dir`` already contains the first run, it is reused.
    """
    registry = IdRegistry(spark, output_dir or new_temp_path(spark, "company-ids"))
    tables = SourceTables.read(spark, data_dir)
    if not registry.ids.batches():
        registry.open(cluster_domains(select_domain_phones(tables)))
    updated = get_updated_records(
        tables, stack_messages(read_feeds(spark, data_dir), "phone"), "phone"
    )
    return registry.refresh(
        2, cluster_domains(SourceTables.unstack(updated.drop("branch")))
    )
