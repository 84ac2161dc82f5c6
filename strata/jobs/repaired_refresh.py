"""A full refresh over landing files that are mended first, where they can be."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.maintenance_jobs import mended_documents, mended_order_files
from strata.jobs.refresh import DEFAULT_RUN_TS, Refresh, dataset_store
from strata.operators.repair import repair_delimiters
from strata.plans.quality import without_letters
from strata.schemas import ITEM_FIELDS
from strata.session import materialize
from strata.sources.yaml_records import parse_yaml_files


def _clean_product_ids(orders: DataFrame) -> DataFrame:
    """Order lines whose product id held letters around a number name that number."""
    def clean(item):
        stripped, number = without_letters(item["product_id"])
        product = F.when((stripped != item["product_id"]) & number.isNotNull(), number.cast("string")).otherwise(item["product_id"])
        return F.when(item.isNotNull(), F.struct(*[(product if f == "product_id" else item[f]).alias(f) for f in ITEM_FIELDS]))

    return orders.withColumn("items", F.transform("items", clean))


@dataclass
class RepairedRefresh(Refresh):
    """A refresh that reads mended text in place of what it replaces.

    The text of each mended file, document and line is stored with its repairs
    in the tables ``repaired_order_files``, ``repaired_customer_documents`` and
    ``repaired_catalogue_lines``.
    """

    mended: dict[str, DataFrame] = field(default_factory=dict)

    def mend(self) -> None:
        parsed = materialize(parse_yaml_files(super().inputs("order_yaml")))
        self.mended["order_yaml"] = self.table("repaired_order_files", lambda: mended_order_files(parsed)).where("repaired")
        self.mended["customer_json"] = self.table(
            "repaired_customer_documents", lambda: mended_documents(super(RepairedRefresh, self).inputs("customer_json"))).where("repaired")
        self.mended["product_lines"] = self.table(
            "repaired_catalogue_lines", lambda: repair_delimiters(super(RepairedRefresh, self).inputs("product_lines"))
        ).where(F.col("status") == "repaired")
        again = self.mended["order_yaml"].select("file_name", F.col("repaired_text").alias("content"))
        self._parsed = materialize(parsed.join(again, "file_name", "left_anti").unionByName(parse_yaml_files(again)))

    def inputs(self, name: str) -> DataFrame:
        rows = super().inputs(name)
        if name not in self.mended:
            return rows
        keys, text, new = (["file_name", "line_no"], "line", "repaired_line") if name == "product_lines" else (
            ["file_name"], "content", "repaired_text")
        # A repeated line is mended once, like each of its copies.
        mended = self.mended[name].select(*keys, F.col(new).alias("_new")).dropDuplicates(keys)
        return rows.join(mended, keys, "left").withColumn(text, F.coalesce("_new", text)).select(*rows.columns)

    def landed_orders(self) -> DataFrame:
        return _clean_product_ids(super().landed_orders())

    def recovered(self) -> dict[str, int]:
        """Rows of each bronze table that come from mended text."""
        found = {}
        for table, source in (("bronze_orders", "order_yaml"), ("bronze_customers", "customer_json"), ("bronze_products", "product_lines")):
            keys = {"source_file": "file_name"} | ({"line_no": "line_no"} if source == "product_lines" else {})
            mended = self.mended[source].select(*[F.col(old).alias(new) for new, old in keys.items()])
            found[table] = self.read(table).join(mended, list(keys), "left_semi").count()
        return found


def repaired_refresh_job(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rows stored per table, and how many of each bronze table's were recovered by repairs."""
    run = RepairedRefresh(spark, data_dir, dataset_store(spark, data_dir), run_ts=run_ts, run_name="repaired")
    run.mend()
    names = run.full()
    recovered = run.recovered()
    return spark.createDataFrame([(n, int(run.counts[n]), recovered.get(n)) for n in names],
                                 "table_name string, rows bigint, recovered bigint")
